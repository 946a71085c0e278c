"""Jobs that run the corpus operators on a directory of ``documents``, ``pages`` and ``embeddings`` tables."""

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from gridseries.functions.sql import is_one_of, literal
from gridseries.llm.credentials import DETECTORS, find_credentials
from gridseries.llm.language import identify_languages
from gridseries.llm.language_model import LanguageModel
from gridseries.llm.lines import drop_repeated_lines
from gridseries.llm.manifest import (
    Manifest,
    folded,
    leaf_digest,
    concat_sibling_digests,
)
from gridseries.llm.mixing import MixConfig, cycling_weights, plan_mix
from gridseries.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from gridseries.llm.packing import pack_pieces
from gridseries.llm.piece_vocabulary import PieceVocabulary
from gridseries.llm.pieces import encode_pieces
from gridseries.llm.search import quantize_embeddings, top_inner_products
from gridseries.llm.sharding import assign_shards, compute_shard_id
from gridseries.llm.surrogates import replace_personal_data
from gridseries.llm.tables import read_table, checkpoint_df
from gridseries.llm.tokens import tokenize_into_pieces
from gridseries.llm.vector_duplicates import find_near_duplicate_vectors
from gridseries.llm.web_pages import (
    extract_declared_language,
    extract_host,
    extract_prose,
)
from gridseries.llm.whitening import Whitening
from gridseries.operators.columns import derive_with_pushdown_barrier
from gridseries.session import LOG

SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2
SURROGATE_SECRET_CONFIG_KEY = "spark.gridseries.surrogates.secret"

_INSECURE_DEFAULT_KEY = "for trial runs only"


def read_tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a file from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return Path(directory, filename).read_bytes()


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the surrogate key from the session config, or log a warning and return an insecure default."""
    key = spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, None)
    if not key:
        LOG.warning(
            "%s is not set, so anyone can test guesses against these surrogates",
            SURROGATE_SECRET_CONFIG_KEY,
        )
    return key or _INSECURE_DEFAULT_KEY


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into byte-level BPE ids, split into pieces that fit a training sequence."""
    tokenizer_json = read_tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    return tokenize_into_pieces(docs, tokenizer_json, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    pieces = (
        tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark))


def document_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    vocabulary = PieceVocabulary(
        read_tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        vocabulary,
        verify=True,
    )
    return encoded.selectExpr("doc_id", "ids", "size(ids) AS n_tokens", "round_trips")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), NearDuplicateConfig(shingle_words=2)
    )


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity within each label."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot, record size and checksum, and its assignment after adding one shard."""
    text_bytes = "binary(coalesce(text, ''))"
    docs = read_table(spark, data_dir, "documents")
    records = docs.selectExpr(
        "doc_id",
        f"length({text_bytes}) + 16L AS size",
        f"crc32({text_bytes}) AS text_crc32",
    )
    sharded = assign_shards(records, shards).selectExpr(
        *records.columns, "'key' AS law", "shard", "slot"
    )
    return sharded.withColumn(
        "grown_shard", compute_shard_id(sharded, "doc_id", shards + 1)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product neighbours of every fiftieth embedding, quantized to eight fractional bits."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), 256)
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page, using a model trained on a sample of labelled documents.

    Pages are classified by their prose, declared language and host; documents by their text and source.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    page_features = {
        "text": extract_prose("html"),
        "declared": extract_declared_language("html"),
        "host": extract_host("url"),
    }
    features = docs.selectExpr("doc_id", "text", "source AS host").unionByName(
        pages.select(
            "page_id", *(column.alias(name) for name, column in page_features.items())
        ),
        allowMissingColumns=True,
    )
    return identify_languages(
        features, LanguageModel.fit(docs), keys=("doc_id", "page_id")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential findings as ``kind:start:end``, with counts and a digest of the strong ones."""
    docs = read_table(spark, data_dir, "documents")
    strong_kinds = [detector.kind for detector in DETECTORS if not detector.is_weak]
    detector_order = (
        f"array_position({literal([detector.kind for detector in DETECTORS])}, kind)"
    )
    finding = f"struct(start, {detector_order}, kind, concat_ws(':', kind, start, `end`) AS span)"
    findings = (
        find_credentials(docs)
        .groupBy("doc_id")
        .agg(expr(f"array_sort(collect_list({finding})) AS found"))
    )
    return (
        docs.select("doc_id")
        .join(findings, "doc_id", "left")
        .selectExpr(
            "doc_id",
            *(
                f"coalesce(array_size(filter(found, f -> f.kind = '{kind}')), 0L) AS n_{kind}"
                for kind in strong_kinds
            ),
            f"sha2(concat_ws(',', filter(found, f -> {is_one_of('f.kind', strong_kinds)}).span), 256) AS base_sha256",
            "concat_ws(',', found.span) AS spans",
        )
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's leaf and proof in a Merkle tree grouped by language, and run a tamper test.

    The test lower-cases A to Z in a third of the texts, selected by a checksum of the id. Each selected leaf yields
    a new version of the tree, whose root is ``folded_root``. For the other leaves, that root is recomputed from
    the original leaf and its proof.
    """
    metadata_columns = ["doc_id", "source", "lang", "n_chars"]
    tampered_digest = leaf_digest(
        [
            *metadata_columns,
            f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')",
        ]
    )
    new_leaf = f"if(crc32(string(doc_id)) % 3 = 0, {tampered_digest}, NULL) AS new_leaf"
    docs = read_table(spark, data_dir, "documents")
    leaves = checkpoint_df(
        docs.selectExpr(
            "doc_id",
            "lang",
            f"{leaf_digest([*metadata_columns, 'text'])} AS leaf",
            new_leaf,
        )
    )
    manifest = Manifest.build(leaves, key="doc_id", group="lang")

    digests = (
        f"sha2({concat_sibling_digests('path')}, 256) AS proof_sha256",
        f"{folded('leaf', 'path')} AS refolded",
    )
    proofs = manifest.proofs().selectExpr("* EXCEPT (path)", *digests)
    versions = manifest.versions(leaves).selectExpr(
        "tree", "position", "root AS new_root"
    )
    results = proofs.join(versions, ["tree", "position"], "left").selectExpr(
        "key AS doc_id",
        "leaf",
        "subroot",
        "root",
        "proof_sha256",
        "coalesce(new_root, refolded) AS folded_root",
    )
    return results.withColumn("verified", expr("folded_root = root"))


def whitened_embeddings(
    spark: SparkSession, data_dir: str, *, components: int = 16
) -> DataFrame:
    """Return the leading whitened components of each embedding.

    Values are first quantized to six fractional bits and shifted by a large offset. ``deviation`` is the exact
    squared distance from the mean, times the square of the distinct vector count ``n``. It is null on 64-bit
    overflow.
    """
    offset = 1_000_000
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), 64)
    vectors = vectors.withColumn(
        "embedding", expr(f"transform(embedding, x -> x + {offset})")
    )
    model = Whitening.fit(vectors, components, padding=offset)
    totals = (
        f"try_cast({literal([str(total) for total in model.totals])} AS array<bigint>)"
    )
    scaled_diff = (
        f"try_subtract(try_multiply({model.count}L, coalesce(x, {offset})), total)"
    )
    scaled_diffs = f"zip_with(embedding, {totals}, (x, total) -> {scaled_diff})"
    deviation = f"aggregate({scaled_diffs}, 0L, (squares, gap) -> try_add(squares, try_multiply(gap, gap)))"
    exploded = derive_with_pushdown_barrier(
        model.apply(vectors), {"deviation": deviation}
    ).selectExpr("*", "posexplode(whitened)")
    return exploded.selectExpr(
        "vec_id",
        "pos + 1 AS component",
        f"{model.count}L AS n",
        "deviation",
        "col AS whitened",
        f"double(get({literal(model.explained)}, pos)) AS explained",
        f"{literal(model.identity_error)} AS identity_error",
    )


def mixed_documents(
    spark: SparkSession, data_dir: str, *, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return how many times the mix samples each document, cycling weights 5, 2, 1 over sources sorted by name."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), cycling_weights([5, 2, 1]), mix
    ).drop("identity")
