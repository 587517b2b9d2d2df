"""Detect and redact personal data (PII) using a weakly supervised span classifier."""

from threadtone.llm.pii.detection import (
    find_personal_data,
    fit_classifier,
    redact_personal_data,
)

__all__ = ["find_personal_data", "fit_classifier", "redact_personal_data"]
