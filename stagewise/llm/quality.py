"""Quality rules for documents, and lines that a host repeats on page after page.

Rules on single texts find stubs and texts that repeat themselves. What they
miss is boilerplate: menus, licences and notices that are fine once and
worthless in thousands of documents. Lines are therefore compared across each
host: a line that too many distinct documents hold is removed, and a
document of which too little is left is rejected.

Copies of one document share all lines without any being boilerplate. So a
line counts only if what stands around it differs more than it does in near copies.
The smallest hash of two neighbouring words outside the line tells: texts with one
of their own are as frequent as words of their own. Further boilerplate
around the line makes them fewer, so they are averaged over several independent
hashes and held against the few that near copies would give.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.session import stored

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3
LEAST_WORDS = 50
#: Most words in repeated windows, as a percentage of all words.
MOST_REPEATED = 50
#: Distinct documents of one host that may share a line.
LINE_LIMIT = 6
#: Word pairs that a near copy has for itself, at most, in percent. Texts that share 80% of
#: their five-word shingles have 11% of these for themselves, which makes 5% of their pairs.
NEAR_COPY_OWN = 5
#: Orders of the word pairs; the first pair in each stands for what is around a line.
ORDERS = 16
#: Comes after every pair.
NO_PAIR = 2**63 - 1
#: Words that must be left without boilerplate, in percent.
LEAST_LEFT = 30


def words_of(text: Column) -> Column:
    """The words of a text: runs without ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


def _covered_words(starts: Column) -> Column:
    """Words under windows that begin at the ascending positions ``starts``."""
    first = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(seen: Column, start: Column) -> Column:
        end = start + WINDOW
        return F.struct(
            (seen["words"] + end - F.greatest(start, seen["end"])).alias("words"), end.alias("end")
        )

    return F.aggregate(starts, first, add, lambda seen: seen["words"])


def measure(docs: DataFrame) -> DataFrame:
    """Measures of every whole text of ``docs`` (``doc_id``, ``text``, ``source``).

    Per row: ``doc_id``; ``text_hash``, equal for equal texts; ``n_words``; ``word_chars``; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in windows of three that the text has twice or more;
    and ``lines``, for each line with a word ``place``, its position in the text,
    ``line``, a hash of its host and normalised text, and ``words``, their number.
    ``around`` has for each order of the word pairs ``first``, the first pair of
    the text, ``line``, where it stands, and ``second``, the first in other lines.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    placed = F.transform(
        F.split("text", "\n"), lambda line, place: F.struct(place.alias("place"), line.alias("text"))
    )
    split = docs.select(docs["doc_id"], docs["source"], text.alias("text")).select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_hash"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).alias("n_symbols"),
        words_of(F.col("text")).alias("words"),
        F.filter(placed, lambda held: held["text"].rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
    )

    def window(start: Column) -> Column:
        its_words = [F.get("words", start + k) for k in range(WINDOW)]
        return F.struct(F.xxhash64(*its_words).alias("hash"), start.alias("start"))

    last = F.size("words") - WINDOW
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window))

    def hashed(held: Column) -> Column:
        line = held["text"]
        usual = F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0")
        words = words_of(line)
        pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))
        return F.struct(
            held["place"].alias("place"),
            F.xxhash64("source", F.regexp_replace(usual, SPACES, " ")).alias("line"),
            F.size(words).alias("words"),
            pairs.alias("pairs"),
        )

    def flipped(order: int):
        bits = F.lit((order - ORDERS // 2) * (2**64 // ORDERS))
        return lambda pair: pair.bitwiseXOR(bits)

    def with_firsts(line: Column) -> Column:
        # Hashes with other leading bits flipped have another smallest one.
        firsts = [
            F.coalesce(F.array_min(F.transform(line["pairs"], flipped(order))), F.lit(NO_PAIR))
            for order in range(ORDERS)
        ]
        return F.struct(line["place"], line["line"], line["words"], F.array(*firsts).alias("firsts"))

    sorted_windows = split.select(
        "doc_id",
        "text_hash",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines.text"))).cast("long").alias("n_dup_lines"),
        F.transform(F.transform("lines", hashed), with_firsts).alias("sketched"),
        F.sort_array(windows).alias("windows"),
    )

    def repeated(window: Column, place: Column) -> Column:
        beside = [F.get("windows", place - 1)["hash"], F.get("windows", place + 1)["hash"]]
        return F.coalesce(beside[0] == window["hash"], F.lit(False)) | F.coalesce(
            beside[1] == window["hash"], F.lit(False)
        )

    def first_and_second(order: Column) -> Column:
        firsts = F.transform(
            "sketched", lambda line: F.struct(F.get(line["firsts"], order).alias("pair"), line["line"].alias("line"))
        )
        return F.struct(firsts.alias("all"), F.array_min(firsts).alias("first"))

    def without_the_rest(found: Column) -> Column:
        elsewhere = F.filter(found["all"], lambda x: x["line"] != found["first"]["line"])
        return F.struct(
            found["first"]["pair"].alias("first"),
            found["first"]["line"].alias("line"),
            F.coalesce(F.array_min(elsewhere)["pair"], F.lit(NO_PAIR)).alias("second"),
        )

    orders = F.sequence(F.lit(0), F.lit(ORDERS - 1))
    again = F.sort_array(F.transform(F.filter("windows", repeated), lambda w: w["start"]))
    return sorted_windows.select(
        "doc_id",
        "text_hash",
        "n_words",
        "word_chars",
        F.col("n_symbols").cast("long").alias("n_symbols"),
        "n_dup_lines",
        F.coalesce(_covered_words(again), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform("sketched", lambda line: F.struct(line["place"], line["line"], line["words"])).alias("lines"),
        F.transform(F.transform(orders, first_and_second), without_the_rest).alias("around"),
    )


def boilerplate(measured: DataFrame, line_limit: int = LINE_LIMIT) -> DataFrame:
    """Hashes of lines that more than ``line_limit`` distinct documents of a host hold.

    Equal texts count as one, and so does a line that stands in a text more than once.
    """
    texts = measured.groupBy("text_hash").agg(F.min("row").alias("row")).select("row")
    held = measured.join(texts, "row", "left_semi").select(
        "row", F.explode(F.array_distinct("lines.line")).alias("line")
    )
    common = held.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") > line_limit)
    places = held.join(common.select("line"), "line", "left_semi")
    around = places.join(measured.select("row", "around"), "row").select(
        "line", F.posexplode("around").alias("order", "pair")
    )
    value = F.when(F.col("pair.line") == F.col("line"), F.col("pair.second")).otherwise(F.col("pair.first"))
    values = around.groupBy("line", F.xxhash64("order", value).alias("value")).agg(F.count("*").alias("n"))
    counted = values.groupBy("line").agg(F.count("*").alias("distinct"), F.sum("n").alias("n"))
    of_near_copies = NEAR_COPY_OWN * F.col("n")
    return counted.where(100 * F.col("distinct") > 100 * ORDERS * line_limit + of_near_copies).select("line")


def without_lines(text: Column, places: Column) -> Column:
    """``text`` without the lines at the positions ``places``."""

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(left, lambda place: F.get(lines, place)), "\n")

    split_once = F.transform(F.array(F.split(text, "\n")), rest)
    return F.when(F.size(places) > 0, split_once[0]).otherwise(text)


def judge(docs: DataFrame, line_limit: int = LINE_LIMIT) -> DataFrame:
    """Apply all rules to ``docs`` (``doc_id``, ``text``, ``source``), one row for each row.

    To the measures come ``base_failed`` (fewer than 50 words, or over half of
    them in repeated windows), ``boilerplate_words``, ``boilerplate_lines``, the
    positions of these lines in the text, from 0, and ``kept``: false for
    ``base_failed`` and where boilerplate leaves less than 30% of the words.

    A missing text is an empty one and fails, a missing source is a host of
    its own, a missing ``doc_id`` stays missing, repeated rows are judged
    alike, no rows give none, and other columns are ignored.
    """
    measured = stored(measure(docs).withColumn("row", F.monotonically_increasing_id()), "quality")
    held = measured.select("row", F.explode("lines").alias("held")).select("row", "held.*")
    removed = (
        held.join(boilerplate(measured, line_limit), "line")
        .groupBy("row")
        .agg(
            F.sum("words").alias("boilerplate_words"),
            F.sort_array(F.collect_list("place")).alias("boilerplate_lines"),
        )
    )
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    )
    judged = (
        measured.drop("lines", "around", "text_hash")
        .join(removed, "row", "left")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
        .withColumn("boilerplate_lines", F.coalesce("boilerplate_lines", F.array().cast("array<int>")))
        .withColumn("base_failed", base_failed)
    )
    left = F.col("n_words") - F.col("boilerplate_words")
    kept = ~F.col("base_failed") & (100 * left >= LEAST_LEFT * F.col("n_words"))
    return judged.withColumn("kept", kept).drop("row")
