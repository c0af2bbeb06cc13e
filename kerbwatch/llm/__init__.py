"""Text corpus preprocessing for language model training.

Filtering: :mod:`quality_rules`, :mod:`quality_classifier`, :mod:`toxicity`, :mod:`url_filter`.
Deduplication: :mod:`near_duplicates`, :mod:`fingerprints`. Redaction: :mod:`pii`.
Layout: :mod:`mixing`, :mod:`sharding`, :mod:`packing`.

Operators add columns to their input DataFrame, replacing any existing columns of the same name.
All other columns pass through unchanged, regardless of name. An input may be evaluated more than
once, so it must be deterministic.
"""

from kerbwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
