"""Gazetteers (lowercase word lists) used by the labelers."""


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common English, German, French and Spanish names.
GIVEN_NAMES = _word_set("""
    alejandro alice amanda ana andrea andreas andrew anna anne anthony antonio barbara betty brian
    camille carlos carmen catherine charles christopher claire daniel david donald elena elizabeth
    emily emma francisco françois george hannah hans helen isabel isabelle jacques james jane javier
    jean jennifer jessica john jorge josé joseph joshua juan julia jürgen karen kevin klaus laura
    linda lisa louis lucía luis lukas manuel margaret maria maría marie mary matthew michael michel
    michelle miguel monika nancy nathalie nicolas oliver olivia pablo patricia paul pedro peter
    petra philippe pierre richard robert sabine sandra sarah sofia sophie stefan steven susan thomas
    ursula william wolfgang
""")
FAMILY_NAMES = _word_set("""
    adams allen anderson baker bauer becker bernard brown campbell carter chen clark davis díaz doe
    dubois dupont durand evans fernández fischer fournier garcia garcía girard gómez gonzalez
    gonzález harris hernandez hernández hoffmann jackson johnson jones kim klein koch kumar laurent
    lee lefebvre leroy lewis lopez lópez martin martinez martínez meyer miller mitchell moore moreau
    moreno müller nelson nguyen patel perez pérez petit richter roberts robinson rodriguez rodríguez
    roux ruiz sanchez sánchez schmidt schneider schulz scott singh smith taylor thompson torres
    wagner walker wang weber williams wilson wright
""")
# Words indicating that a capitalised phrase is a location, organisation or date.
NON_PERSON_NAME_WORDS = _word_set("""
    airport avenue bank bay bridge center centre church city college company corporation county
    foundation hospital hotel inc institute island lake library ltd mount museum park river road
    saint san santa school square station street university monday tuesday wednesday thursday friday
    saturday sunday the
""")
STREET_TYPES = _word_set("""
    alley ave avenue blvd boulevard close court crescent drive highway lane parkway place rd road
    square st street terrace way
""")
MONTHS = _word_set("""
    january february march april may june july august september october november december
""")
TOP_LEVEL_DOMAINS = _word_set("com org net edu gov io de fr es uk")
# API key and token prefixes used by common services.
KEY_PREFIXES = ("AKIA", "ghp_", "gho_", "ghs_", "sk_", "rk_", "xoxb-", "eyJ")
# Card number prefixes of the major payment networks.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011")

# Context keywords that typically precede each kind of span.
MAIL_CUES = _word_set("contact email mail reach write courriel correo")
HOST_CUES = _word_set("address client host ip ipv server")
PHONE_CUES = _word_set(
    "call cell fax mobile phone tel telephone telefon téléphone teléfono"
)
ACCOUNT_CUES = _word_set("""
    account acct card iban licence license passport patient visa konto carte compte cuenta tarjeta
""")
CUES = {
    "email": MAIL_CUES,
    "mailbox": MAIL_CUES,
    "ip": HOST_CUES,
    "host": HOST_CUES,
    "phone": PHONE_CUES,
    "telephone": PHONE_CUES,
    "card": ACCOUNT_CUES,
    "iban": ACCOUNT_CUES,
    "account": ACCOUNT_CUES,
    "ssn": _word_set("ssn security taxpayer"),
    "secret": _word_set(
        "apikey auth bearer key passwd password pwd secret token passwort contraseña"
    ),
    "birthdate": _word_set(
        "birth birthday born dob geboren naissance né née nacido nacida"
    ),
    "address": _word_set("address deliver live lives resides ship adresse dirección"),
    "name": _word_set(
        "dear dr mr mrs ms name named patient prof signed frau herr mme sr sra"
    ),
}
# Context keywords that typically precede a non-PII number or code.
NON_PII_CUES = _word_set("""
    build checksum commit doi invoice isbn issn md order part published release released revision
    serial sha sku ticket tracking updated version
""")
