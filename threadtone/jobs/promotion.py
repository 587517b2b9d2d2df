"""Promote a newly trained model to production only if it outperforms the current model."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame

from threadtone.model import CLASSIFIERS, SentimentModel
from threadtone.operators.evaluation import roc_auc
from threadtone.sources.commits import CommitLog
from threadtone.sources.models import load_model, save_model

DECISIONS_FOLDER = "decisions"
DECISION_FILE = "decision.json"


def promote_if_better(
    candidate: SentimentModel, examples: DataFrame, serving_dir: str
) -> bool:
    """Replace the model in ``serving_dir`` if both of the candidate's test AUCs are higher.

    Both models are evaluated on the half of ``examples`` held out from the candidate's classifier.
    A test split that lacks a class has no defined AUC and blocks promotion. The AUCs and the
    decision are logged under ``serving_dir/decisions``. Returns whether the candidate was promoted.
    """
    spark = examples.sparkSession
    models = {"incumbent": load_model(spark, serving_dir), "candidate": candidate}
    renamed_models = [replace(model, name=role) for role, model in models.items()]
    aucs: dict[str, dict] = {role: {} for role in models}
    for row in roc_auc(examples, renamed_models, test_half_only=True).collect():
        aucs[row.model_name][row.classifier] = row.auc
    old_aucs, new_aucs = aucs.values()
    promoted = all(
        new_aucs[name] is not None and new_aucs[name] > old_aucs[name]
        for name in CLASSIFIERS
    )
    record = {
        role: {"name": model.name, "test_auc": aucs[role]}
        for role, model in models.items()
    }
    with CommitLog(spark, f"{serving_dir}/{DECISIONS_FOLDER}").commit() as commit_dir:
        (commit_dir / DECISION_FILE).write_text(
            json.dumps({**record, "promoted": promoted}, indent=2)
        )
        if promoted:
            save_model(candidate, serving_dir, overwrite=True)
    return promoted
