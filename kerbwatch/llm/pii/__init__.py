"""Detect and redact PII by scoring candidate spans with gradient-boosted trees.

Strict patterns (:mod:`patterns`) detect unambiguous matches. High-recall generators
(:mod:`candidates`) propose many overlapping spans, boosted trees (:mod:`boosting`) score each by its
format and context, and calibrated thresholds select which to redact (:mod:`redaction`).
:mod:`examples` generates synthetic annotated texts for an unlabeled corpus.
"""

from kerbwatch.llm.pii.examples import made_up_annotations
from kerbwatch.llm.pii.redaction import Redactor, RedactorSettings, train_redactor

__all__ = ["Redactor", "RedactorSettings", "made_up_annotations", "train_redactor"]
