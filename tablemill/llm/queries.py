"""Predefined report queries. Each applies one operator, with production settings, to a full documents table."""

import os
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.llm.decontamination import (
    NORMALIZED_WORD_PATTERN,
    decontaminate,
    build_item_index,
)
from tablemill.llm.exact_dedup import find_copies
from tablemill.llm.fill_in_middle import fill_in_middle, restore_text
from tablemill.llm.jaccard_join import JaccardJoin
from tablemill.llm.labelled_lines import generate_labelled_lines
from tablemill.llm.language_model import (
    BlockedCorpus,
    score_documents,
    train_language_model,
)
from tablemill.llm.mixing import plan_mixture, round_robin_weights
from tablemill.llm.packing import pack_documents
from tablemill.llm.periodic_runs import collapse_runs, most_repetitive_run
from tablemill.llm.personal_data import detect_pii, summarize_spans
from tablemill.llm.quality import fit_log_ratios, evaluate_quality
from tablemill.llm.shape_tagger import train_tagger
from tablemill.llm.substring_dedup import remove_repeated_passages
from tablemill.llm.suffix_dedup import remove_repeated_strings
from tablemill.llm.texts import WORD_PATTERN
from tablemill.llm.token_counts import count_tokens
from tablemill.scratch import ScratchFolder
from tablemill.sources.tables import load_table

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
WINDOW, END_ID = 2048, 1


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled as high quality and not labelled as toxic."""
    labels = load_table(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None, **options: Mapping[str, Column]
) -> DataFrame:
    """Return the chunks of ``docs`` with their token ids and their positions in sequences of ``WINDOW`` tokens."""
    return pack_documents(
        docs,
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        END_ID,
        WINDOW,
        **options,
    )


def packed_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the training sequences, with a checksum of its token ids."""
    chunks = build_training_chunks(
        _load_texts(spark, data_dir),
        tokenizer_dir,
        payload={"ids_crc32": F.crc32("ids")},
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter decision, using ``load_trusted_ids`` as the trusted set."""
    docs = _load_texts(spark, data_dir)
    scored_docs = evaluate_quality(
        docs, fit_log_ratios(docs, load_trusted_ids(spark, data_dir))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_docs.select("doc_id", *metric_columns, "base_failed", "kept", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out about one document in seven."""
    docs = _load_texts(spark, data_dir)
    scratch_dir = ScratchFolder(spark, "ngrams")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    train_corpus = BlockedCorpus(docs.filter(~held_out))
    model = train_language_model(train_corpus, scratch_dir.path)
    scores = score_documents(train_corpus, model)
    train_corpus.drop()
    # The held-out seventh of the corpus is smaller than a typical wave, so one wave is enough.
    scores = scores.union(score_documents(docs.filter(held_out), model, waves=1))
    scratch_dir.drop()
    scores = scores.withColumns(
        {"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")}
    )
    count_columns = "n_tokens", "n_known", "train_tokens"
    return scores.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is sampled into a corpus-sized mix with round-robin source weights 1, 2, 3."""
    plan = plan_mixture(
        load_table(spark, data_dir, "documents"),
        round_robin_weights(SOURCE_WEIGHTS),
        MAX_EPOCHS,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a 90% Jaccard similarity threshold over three-word shingles."""
    return JaccardJoin(_load_texts(spark, data_dir), length=3, percent=90).components()


NEAR_COPY_COMPONENTS_SQL = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') w
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) s
        FROM split WHERE len(w) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (s)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))),
    reach AS (SELECT * FROM links UNION SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.other)
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = d.doc_id) AS n_shingles,
           coalesce((SELECT min(other) FROM reach WHERE doc_id = d.doc_id), doc_id) AS component_id
    FROM documents d
"""


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte count and byte-level BPE token count, and whether it exceeds ``limit`` tokens."""
    counts = count_tokens(
        _load_texts(spark, data_dir),
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    groups = find_copies(_load_texts(spark, data_dir), keep="largest")
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_COPIES_SQL = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(_load_texts(spark, data_dir), window=13)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
    WITH split AS (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS w FROM documents),
    words AS (
        SELECT doc_id, unnest(range(len(w))) AS place, unnest(w) AS word,
               unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, len(w) - 11)]) AS passage
        FROM split),
    judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen FROM words),
    marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def pii_spans(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Return each document's PII spans. The tagger is trained on ``labelled``, or on the built-in lines by default."""
    model = train_tagger(
        generate_labelled_lines(spark) if labelled is None else labelled
    )
    return summarize_spans(detect_pii(_load_texts(spark, data_dir), model))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings repeated in the corpus and return removal counts and a digest of the remainder."""
    deduplicated = remove_repeated_strings(_load_texts(spark, data_dir), min_length=200)
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items, matching ten-word windows or shorter items in full."""
    index = build_item_index(
        load_table(spark, data_dir, "benchmark"), min_length=10, coverage_percent=100
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_columns = F.size("item_ids").cast("long").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return decontaminate(_load_texts(spark, data_dir), index).select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


_NORMAL_WORDS_SQL = (
    f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), "
    f"'{NORMALIZED_WORD_PATTERN}')"
)

BENCHMARK_OVERLAPS_SQL = f"""
    WITH split AS (SELECT doc_id, {_NORMAL_WORDS_SQL} AS w FROM documents),
    items AS (SELECT item_id, {_NORMAL_WORDS_SQL} AS w, least(len(w), 10) AS n FROM benchmark),
    windows AS (
        SELECT item_id, n, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
        FROM items WHERE n > 0),
    passages AS (
        SELECT doc_id, unnest(range(len(w) - n + 1)) AS place,
               unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
        FROM split, (SELECT DISTINCT n FROM windows)),
    hits AS (SELECT doc_id, item_id, unnest(range(place, place + n)) AS word FROM passages JOIN windows USING (passage))
    SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def fim_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle (FIM) split, with digests of the transformed and restored text."""
    transformed = fill_in_middle(
        _load_texts(spark, data_dir),
        unit="token",
        percent=90,
        suffix_first_percent=20,
        seed=1,
    )
    return transformed.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


MIDDLE_FILLS_SQL = """
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS u, len(u) AS n,
               [('0x' || sha256('1:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
        FROM documents),
    parts AS (
        SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
               coalesce(array_to_string(u[1:a], ''), '') AS prefix,
               coalesce(array_to_string(u[a + 1:b], ''), '') AS middle,
               coalesce(array_to_string(u[b + 1:n], ''), '') AS suffix,
               CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                    WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
        FROM split)
    SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
           if(form = 'plain', NULL, length(middle)) AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                            WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                            ELSE whole END) AS output_sha256,
           sha256(whole) AS restored_sha256
    FROM parts
"""


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Summarize each document's runs of at least 24 words and three periods: count, most repetitive run and digests."""
    best_run = F.col("best")
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed = collapse_runs(docs, min_length=24, min_repeats=3).withColumn(
        "best", most_repetitive_run(F.col("runs"))
    )
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.call_function("div", 1000 * best_run["length"], best_run["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")
