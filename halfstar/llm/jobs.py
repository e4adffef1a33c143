"""Jobs that run each operator on the full corpus in a directory and report counts and digests instead of texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.canopies import CanopySearch
from halfstar.llm.columns import WORD_PATTERN, evaluate_once, sanitize_text
from halfstar.llm.corpus import read_benchmark, read_documents, read_labels
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.fill_in_middle import FillInMiddle
from halfstar.llm.language import LanguageProfiles
from halfstar.llm.language_model import SuffixTreeModel, TreeSettings
from halfstar.llm.licenses import find_licenses
from halfstar.llm.near_duplicates import find_near_duplicate_clusters
from halfstar.llm.order_minhash import OrderMinHash
from halfstar.llm.packing import (
    DEFAULT_SEQUENCE_LENGTH,
    tokenize_into_pieces,
    pack_pieces,
)
from halfstar.llm.quality import assess_quality
from halfstar.llm.secret_scan import BASE_RULES, find_secrets
from halfstar.llm.sharding import assign_shards, text_size
from halfstar.llm.spelling import (
    MIN_COUNT,
    MIN_LETTERS,
    count_words,
    group_spellings,
    extract_words,
)
from halfstar.llm.substrings import find_repeated_passages
from halfstar.llm.tokens import read_tokenizer
from halfstar.llm.toxicity import THRESHOLD, ToxicityModel


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and keeping duplicates adjacent."""
    sizes_df = read_documents(spark, data_dir).select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(sanitize_text()).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded_df = assign_shards(
        sizes_df, n_shards, F.col("size"), F.col("text_hash"), F.col("doc_id")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license, if any, and list all matches as ``license:start:end``."""
    licenses_df = find_licenses(read_documents(spark, data_dir))
    n_matches = F.size("matches").cast("long").alias("n_matches")
    return licenses_df.select(
        "doc_id",
        "license",
        "terms",
        "dice",
        n_matches,
        _format_spans("matches", "license").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a toxicity classifier trained on the labels of two thirds of the corpus.

    ``predicted`` uses the global threshold, and ``flagged`` uses the per-language threshold.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(1, n_folds=3)
    scored_df = ToxicityModel.fit(
        docs, read_labels(spark, data_dir).filter(~is_held_out)
    ).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "flagged",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and flag contaminated documents."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base quality rules and the thresholds for its language and source."""
    return assess_quality(read_documents(spark, data_dir)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        "array_join(outliers, ',') AS outliers",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the corpus."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", _is_in_fold(2, n_folds=4)
    )
    profiles = LanguageProfiles.fit(docs.filter("NOT held_out"))
    return profiles.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document as ``kind:start:end``, with counts and a digest for the base rules."""
    secrets_df = find_secrets(read_documents(spark, data_dir))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return secrets_df.select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_secrets(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans("secrets", "kind").alias("spans"),
    )


def near_duplicate_report(
    spark: SparkSession,
    data_dir: str,
    threshold: float = OrderMinHash.threshold,
    k: int = OrderMinHash.k,
    miss_rate: float = OrderMinHash.miss_rate,
) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates; ``kept`` marks the cluster representative.

    Near duplicates have a similarity of at least ``threshold`` over ``k``-word shingles. With ``miss_rate`` 0, no
    text skips any of its keys.
    """
    search = CanopySearch(OrderMinHash(threshold, k, miss_rate=miss_rate))
    clusters_df = find_near_duplicate_clusters(read_documents(spark, data_dir), search)
    return clusters_df.selectExpr("*", "doc_id <=> class_id AS kept")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize each document and bin-pack the resulting pieces into as few sequences as possible."""
    pieces_df = tokenize_into_pieces(
        read_documents(spark, data_dir), read_tokenizer(folder=tokenizer_dir), capacity
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that appear in an earlier document, and report word counts and a digest of the rest."""
    n_words = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words")

    def summarize(kept_words: Column) -> Column:
        digest = F.sha2(F.concat_ws(" ", kept_words), 256)
        return F.array(
            F.struct(F.size(kept_words).alias("n_kept"), digest.alias("kept_sha256"))
        )

    deduped_df = find_repeated_passages(read_documents(spark, data_dir))
    counts_df = deduped_df.select(
        "doc_id",
        n_words,
        F.inline(
            evaluate_once(
                F.regexp_extract_all("kept_text", F.lit(WORD_PATTERN), 0), summarize
            )
        ),
    )
    return counts_df.selectExpr(
        "doc_id", "n_words", "n_words - n_kept AS n_removed", "kept_sha256"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, max_depth: int = TreeSettings.max_depth
) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree model trained on four fifths of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(1, n_folds=5)
    model = SuffixTreeModel.fit(docs.filter(~is_held_out), TreeSettings(max_depth))
    train_tokens = F.lit(model.unigrams.n_tokens).cast("long").alias("train_tokens")
    score_cols = ("base_score", "score", "perplexity", "mean_context")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        *score_cols,
    )


def spelling_variants(
    spark: SparkSession,
    data_dir: str,
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """List the corpus vocabulary, mapping each likely misspelling to its much more frequent spelling."""
    occurrences_df = extract_words(read_documents(spark, data_dir), min_letters)
    return group_spellings(count_words(occurrences_df, min_letters, min_count))


def fill_in_middle_report(
    spark: SparkSession,
    data_dir: str,
    unit: str = FillInMiddle.unit,
    seed: int = FillInMiddle.seed,
) -> DataFrame:
    """Apply fill-in-the-middle to most documents, with digests of the output and restored text for round-trip checks."""
    fim = FillInMiddle(unit=unit, seed=seed)
    return fim.transform(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            F.col("n_units").alias("n"),
            "form",
            "prefix_chars",
            "middle_chars",
        ),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fim.restored(), 256).alias("restored_sha256"),
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids always match, which keeps them out of the training set."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def _format_spans(spans: Column | str, label: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span[label], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
