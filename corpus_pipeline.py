"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory.
All stages except the last return the ``documents`` schema.

Every stage processes the full text, ignores extra columns and returns no rows for empty input. Rows with the same
ID count as one document, and only one is packed. A null ``lang``, ``source`` or ``n_chars`` never drops a row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, length, struct

from gridseries.llm.jobs import build_packing_manifest, get_surrogate_key
from gridseries.llm.language import identify_languages
from gridseries.llm.language_model import UNDETERMINED, LanguageModel
from gridseries.llm.lines import drop_repeated_lines
from gridseries.llm.near_duplicates import find_near_duplicates
from gridseries.llm.sparse_join import sparse_join
from gridseries.llm.surrogates import replace_personal_data
from gridseries.llm.tables import read_table, checkpoint_df

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LABELLED_FOLDER_CONFIG_KEY = "spark.gridseries.language.labelled"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents with none, such as those with null or empty text.

    Rows with a null ID are also dropped. The model is trained on the labelled documents in the directory set by
    ``spark.gridseries.language.labelled``, which defaults to the input directory. Raises ``ValueError`` if there
    are documents to classify but no labels to train on.
    """
    model = LanguageModel.fit(
        read_table(
            spark,
            spark.conf.get(LABELLED_FOLDER_CONFIG_KEY, None) or sf_dir,
            "documents",
        )
    )
    if model.languages == (UNDETERMINED,) and not docs.isEmpty():
        raise ValueError(
            f"no document has a lang to learn from; set {LABELLED_FOLDER_CONFIG_KEY} to a folder with some"
        )
    model_input_df = docs.selectExpr("doc_id", "lang", "text", "source AS host")
    predictions_df = identify_languages(model_input_df, model, keys=("doc_id", "lang"))
    doc_languages_df = predictions_df.groupBy("doc_id").agg(
        expr("min(if(kept, language, NULL)) AS language"),
        expr("every(kept AND lang <=> language) AS is_right"),
    )
    valid_df = docs.select(*DOCUMENT_COLUMNS).where("doc_id IS NOT NULL")
    joined_df = sparse_join(
        valid_df,
        checkpoint_df(doc_languages_df.where("NOT is_right")),
        "doc_id",
        "left",
    )
    identified_df = joined_df.where("is_right IS NULL OR language IS NOT NULL")
    return identified_df.withColumn("lang", coalesce("language", "lang")).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no remaining lines or a null ID."""
    return _with_char_count(
        drop_repeated_lines(docs).where("n_lines > n_repeated + n_similar")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Documents with no words or a null ID are always kept. For duplicate IDs, the row whose text sorts last is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    near_duplicate_ids_df = checkpoint_df(
        find_near_duplicates(docs).where("NOT kept").select("doc_id")
    )
    duplicate_ids_df = checkpoint_df(
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    unique_df = sparse_join(
        docs, near_duplicate_ids_df.union(duplicate_ids_df), "doc_id", "left_anti"
    )
    if duplicate_ids_df.isEmpty():
        return unique_df
    duplicates_df = docs.join(
        duplicate_ids_df.subtract(near_duplicate_ids_df), "doc_id", "left_semi"
    )
    return unique_df.union(
        duplicates_df.groupBy("doc_id")
        .agg(F.max(struct(*DOCUMENT_COLUMNS)).alias("row"))
        .select("row.*")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No documents are dropped, and null text stays null."""
    return _with_char_count(replace_personal_data(docs, get_surrogate_key(spark)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence.

    Documents with a null ID are skipped, and null text is treated as empty.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_df(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )
