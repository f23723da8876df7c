"""Quality rules for documents, in built-in column functions only.

Rules on a document alone: too few words, or too many words in passages that the document
repeats. The rule across documents: lines that many documents of a host share are boilerplate,
and a document with little else is rejected.

Copies of one good document share all their lines, too. So a line's documents are counted in
families, by the least hash of a document's runs of words, which near copies have in common;
and a line is kept where one family holds most of its documents.

On pages that are mostly boilerplate, that least hash is often the boilerplate's own. So frequent
lines that this count would keep are counted again, with families taken from the lines that few
other documents have. Only documents with hardly any such lines, as near copies are, keep theirs.
Here lines are known by their own least hash, which a changed word seldom changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stuntlens.llm.stored import stored

BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words
FAMILY_BITS = 24  # left out of a family's hash, so that its value doesn't depend on a text's length
COPY_SHARE = 9  # of two texts that share 80 % of all their windows, each has one in 9 to itself


@dataclass(frozen=True)
class QualityRule:
    """Limits: words at least, percent of words in repeated passages at most; a line is boilerplate
    in more than `line_families` families and, if it has fewer than `long_line` characters, in more
    than `line_percent` of its host's, as short lines recur by chance; and the percent of a
    document's text that must lie outside such lines."""

    least_words: int = 10
    repeat_percent: int = 20
    line_families: int = 20
    long_line: int = 40
    line_percent: float = 1.0
    least_left_percent: int = 20


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _line_hash(line: Column, long_line: int) -> Column:
    """Negative for long lines."""
    value = F.shiftrightunsigned(F.xxhash64(line), 1)
    return F.when(F.length(line) < long_line, value).otherwise(-1 - value)


def _measured(docs: DataFrame, rule: QualityRule, host: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", F.col(host).cast("string").alias("host"), text.alias("text")).select(
        "*", F.array_remove(F.split("text", BLANK_RUN), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    sized = words.withColumn("n", F.size("words")).withColumn(
        "bits", F.ceil(F.log2(F.greatest("n", F.lit(2)))).cast("int"))

    # Each window's hash with its lowest bits replaced by its place: sorted, equal windows are
    # neighbours and still know where they were.
    def window(words: str) -> str:
        return "xxhash64(" + ", ".join(f"get({words}, i + {k})" for k in range(WINDOW)) + ")"

    placed = sized.withColumn("windows", F.expr(f"""sort_array(CASE WHEN n >= {WINDOW} THEN transform(
        sequence(0, n - {WINDOW}),
        i -> shiftleft(shiftright({window('words')}, bits), bits) | CAST(i AS BIGINT)) ELSE CAST(array() AS ARRAY<BIGINT>) END)"""))
    found = placed.withColumn("repeats", F.expr("""sort_array(transform(filter(windows, (x, i) ->
        coalesce(shiftright(x, bits) = shiftright(get(windows, i + 1), bits), false)
        OR coalesce(shiftright(x, bits) = shiftright(get(windows, i - 1), bits), false)),
        x -> x & (shiftleft(1L, bits) - 1)))"""))
    line_keys = F.expr(f"""transform(transform(lines, x -> array_remove(split(x, r'{BLANK_RUN}'), '')), x -> CASE
        WHEN size(x) >= {WINDOW} THEN array_min(transform(sequence(0, size(x) - {WINDOW}), i -> {window('x')}))
        ELSE xxhash64(x) END)""")
    covered = F.expr(f"""aggregate(transform(repeats, (p, i) ->
        least({WINDOW}L, coalesce(get(repeats, i + 1) - p, {WINDOW}L))), 0L, (a, x) -> a + x)""")
    return found.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "host",
        F.col("n").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), BLANKS)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.when(F.size("windows") > 0, F.shiftright(F.get("windows", F.lit(0)), FAMILY_BITS)
               ).otherwise(F.xxhash64("text")).alias("family"),
        line_keys.alias("line_keys"),
        F.transform(F.transform("lines", lambda x: F.lower(F.trim(x))),
                    lambda x: _line_hash(x, rule.long_line)).alias("line_hashes"),
        F.transform("lines", lambda x: F.length(x)).alias("line_chars"))


def _counted(carriers: DataFrame) -> DataFrame:
    """Documents, families and the largest family's documents of each line."""
    return carriers.groupBy("host", "line", "family").agg(F.count("*").alias("docs")).groupBy("host", "line").agg(
        F.count("*").alias("families"), F.sum("docs").alias("docs"), F.max("docs").alias("most"))


def _own_families(measured: DataFrame, rule: QualityRule) -> DataFrame:
    """(row, family) by the lines that few documents of the host have, if they make up more of a
    document than of a near copy."""
    lines = measured.select("row", "host", "family", F.explode(F.arrays_zip("line_keys", "line_chars")).alias("x")).select(
        "row", "host", "family", F.col("x.line_keys").alias("line"), F.col("x.line_chars").alias("chars"))
    shared = measured.select(F.col("host").alias("on_host"), F.explode(F.array_distinct("line_keys")).alias("shared")).groupBy(
        "on_host", "shared").agg(
        F.count("*").alias("docs")).where(2 * F.col("docs") > rule.line_families)
    own = F.col("shared").isNull()
    return lines.join(
        shared, (F.col("line") == F.col("shared")) & F.col("host").eqNullSafe(F.col("on_host")), "left"
    ).groupBy("row", "family").agg(
        F.sum(F.when(own, F.col("chars")).otherwise(0)).alias("own_chars"), F.sum("chars").alias("chars"),
        F.min(F.when(own, F.col("line"))).alias("own")
    ).select("row", F.when(COPY_SHARE * F.col("own_chars") > F.col("chars"), F.col("own")).otherwise(F.col("family")).alias("family"))


def boilerplate_lines(measured: DataFrame, rule: QualityRule) -> DataFrame:
    """(host, line) of the lines above the limits."""
    carriers = measured.select("row", "host", "family", F.explode(F.array_distinct("line_hashes")).alias("line"))
    spread = (F.col("families") > rule.line_families) & (2 * F.col("most") <= F.col("docs"))
    frequent = stored(_counted(carriers).where(F.col("docs") > rule.line_families), "frequent-lines")

    doubtful = frequent.where(~spread).select(F.col("host").alias("on_host"), F.col("line").alias("doubtful"))
    again = stored(carriers.join(
        doubtful, (F.col("line") == F.col("doubtful")) & F.col("host").eqNullSafe(F.col("on_host"))
    ).select("row", "host", "line"), "doubtful-lines")
    families = _own_families(measured.join(again.select("row").distinct(), "row", "left_semi"), rule)
    lines = frequent.where(spread).unionByName(_counted(again.join(families, "row")).where(spread))

    hosts = measured.select("host", "family").distinct().groupBy("host").agg(
        F.count("*").alias("all_families"))
    return lines.join(hosts, lines["host"].eqNullSafe(hosts["host"])).where(
        (F.col("line") < 0) | (100 * F.col("families") > rule.line_percent * F.col("all_families"))).select(lines["host"], "line")


def judge_documents(docs: DataFrame, rule: QualityRule = QualityRule(), host: str = "source") -> DataFrame:
    """A row for each row of docs (doc_id, text and the column named by `host`; more are ignored)
    with its figures, base_failed (the rules on a document alone) and kept (all rules).

    Words are runs of characters other than ASCII blanks. A null text counts as empty and fails;
    documents with a null host form a host of their own.
    """
    measured = stored(_measured(docs, rule, host), "quality-figures")
    common = stored(boilerplate_lines(measured, rule), "boilerplate-lines")
    lines = measured.select("row", "host", F.explode(F.arrays_zip("line_hashes", "line_chars")).alias("x")).select(
        "row", "host", F.col("x.line_hashes").alias("line"), F.col("x.line_chars").alias("chars"))
    common = common.select(F.col("host").alias("on_host"), F.col("line").alias("common"))
    removed = lines.join(common, (F.col("line") == F.col("common")) & F.col("host").eqNullSafe(F.col("on_host"))
                         ).groupBy("row").agg(F.sum("chars").alias("removed"))
    chars = F.aggregate("line_chars", F.lit(0).cast("long"), lambda a, x: a + x)
    return measured.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < rule.least_words)
         | (100 * F.col("n_repeat_words") > rule.repeat_percent * F.col("n_words"))).alias("base_failed"),
        F.coalesce("removed", F.lit(0)).alias("boilerplate_chars"), chars.alias("line_chars")
    ).withColumn("kept", ~F.col("base_failed") & (
        100 * (F.col("line_chars") - F.col("boilerplate_chars")) >= rule.least_left_percent * F.col("line_chars")))


def keep_good_documents(docs: DataFrame, rule: QualityRule = QualityRule(), host: str = "source") -> DataFrame:
    """The documents that pass all rules, with docs' own columns. Rows that repeat a doc_id stay only if
    all of them pass."""
    bad = judge_documents(docs, rule, host).where("NOT kept").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)
