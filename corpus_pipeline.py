"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns. Null texts, null ids, duplicate rows and empty input are
handled as documented by each stage's operator. Stages that send text to Python workers first call
:func:`~kerbwatch.runtime.limit_arrow_batch_size` on the session.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from kerbwatch.llm import queries
from kerbwatch.llm.columns import wrap_row, unwrap_row, word_count
from kerbwatch.llm.mixing import materialize_mix, plan_mix, assign_round_robin_weights
from kerbwatch.llm.near_duplicates import drop_near_duplicates
from kerbwatch.llm.packing import pack_chunks
from kerbwatch.llm.pii import made_up_annotations, train_redactor
from kerbwatch.llm.quality_classifier import train_quality_classifier
from kerbwatch.runtime import new_temp_path, limit_arrow_batch_size


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. Without labels, keep all rows."""
    limit_arrow_batch_size(spark)
    labels = queries.read_labels(spark, sf_dir, "quality", queries.QUALITY_HOLD_OUT)
    scored_df = train_quality_classifier(docs, labels).score(
        wrap_row(docs, text=col("text"))
    )
    return unwrap_row(scored_df.filter(col("score") >= queries.QUALITY_THRESHOLD))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags, keeping all rows and updating ``n_chars`` for redacted texts."""
    limit_arrow_batch_size(spark)
    pii_df = train_redactor(made_up_annotations(spark)).find(
        wrap_row(docs, text=col("text"))
    )
    row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_length = when(size("spans") > 0, length("redacted"))
        row = row.withField("n_chars", coalesce(redacted_length, "row.n_chars"))
    return unwrap_row(pii_df.withColumn("row", row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights. Copies keep their id."""
    wrapped_df = wrap_row(docs, source=col("source")).withColumnRenamed(
        "row", "document"
    )
    weights = assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    plan = plan_mix(wrapped_df, weights, word_count("document.text"))
    return materialize_mix(plan).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    limit_arrow_batch_size(spark)
    return pack_chunks(queries.tokenize_and_chunk(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("pii", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_temp_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
