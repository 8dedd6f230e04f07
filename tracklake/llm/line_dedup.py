"""Remove lines that repeat across the corpus, equal or within a few edits.

The longer a line, the more edits it may differ by (``EDITS_FROM``).  A line cut into
one more segment than edits are allowed keeps at least one segment whole.  So each
line is indexed by its segments, and looked up by the substrings that can line up with
a segment of another.  Equal lines are merged before, and only hashes are shuffled
until candidates are known.  All steps are built-in column functions.

Many short lines can share a segment, as those of a form with a changing number do.
Where one edit is allowed, they meet by all but one of ``PIECES`` small pieces instead,
so only near-equal lines become pairs.  Where more are, lines that share a segment are
told apart by their letter counts while they are joined.

Null texts and lines of white space take no part; repeated rows are treated alike; an
empty table gives no rows; columns beside ``doc_id`` and ``text`` can have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.common import connected_components, documents, free_names, stored

#: Line lengths, each with the edits that a line from there on may differ by.
EDITS_FROM = ((0, 1), (40, 2), (80, 3), (160, 4))
#: Shorter lines are only ever equal or different: one edit can change their meaning.
MIN_NEAR_CHARS = 20
#: Parts of a line of which one may differ when one edit is allowed.
PIECES = 32
#: Characters counted in each line, sixteen to a number: one edit changes two of the counts by one at most.
COUNTED = ("etaoinsrhldcumfp", "gwybvk0123456789")
SPACES = " \t\n\x0b\x0c\r"


def corpus_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line, line_id`` of every line with a word, without outer white space."""
    trimmed = F.btrim("raw", F.lit(SPACES))
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "raw"))
            .select("doc_id", "line_no", trimmed.alias("line")).where("line != ''")
            .withColumn("line_id", F.xxhash64("line")))


def allowed_edits(length: Column, edits: int | None = None) -> Column:
    """Edits that a line of this length may differ by: ``edits`` if given, else as in ``EDITS_FROM``."""
    if edits is not None:
        return F.lit(edits)
    allowed = F.lit(EDITS_FROM[0][1])
    for least, more in EDITS_FROM[1:]:
        allowed = F.when(length >= least, more).otherwise(allowed)
    return allowed


def _most(edits: int | None) -> int:
    return EDITS_FROM[-1][1] if edits is None else edits


def length_class(length: Column) -> Column:
    """A length rounded down to three binary digits; lines of one class have equal segments."""
    low = F.greatest(F.length(F.bin(length)) - 3, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", length, low), low)


def segment_keys(edits: int, moved: bool) -> Column:
    """Hashes of a line's ``edits + 1`` segments of the length that suits its ``class``.

    Half of them are counted from the start, half from the end.  Of two lines within
    ``edits``, one segment of the shorter stands whole in the other, with exactly as many
    edits between it and its end of the line as there are segments: it has ``moved`` by
    that many characters at most.
    """
    size = F.floor(F.col("class") / (edits + 1)).cast("int")
    keys = []
    for number in range(edits + 1):
        back = number > edits // 2
        before = edits - number if back else number
        for move in range(-before, before + 1) if moved else (0,):
            start = F.length("line") - size * (before + 1) - move if back else size * before + move
            keys.append(F.xxhash64("class", F.lit(number), F.substring(F.col("line"), start + 1, size)))
    return F.array(*keys)


def _by_edits(length: Column, edits: int | None, make) -> Column:
    """``make(n)`` for the number n of edits that ``length`` allows."""
    if edits is not None:
        return make(edits)
    allowed, made = allowed_edits(length), make(EDITS_FROM[-1][1])
    for _, fewer in reversed(EDITS_FROM[:-1]):
        made = F.when(allowed == fewer, make(fewer)).otherwise(made)
    return made


def in_classes(lines: DataFrame, edits: int | None) -> DataFrame:
    """``lines`` once for each ``class`` that an equally long or shorter line in reach can have."""
    length = F.length("line")
    near = [length_class(F.greatest(length - F.least(F.lit(shorter), allowed_edits(length, edits)), F.lit(1))) for shorter in range(_most(edits) + 1)]
    return lines.withColumn("class", F.explode(F.array_distinct(F.array(*near))))


def piece_keys(shorter: int) -> Column:
    """Hashes of a line without one of its pieces, for each piece.

    The pieces are those of a line that is ``shorter`` by 0 or 1 characters, so a
    line and the same one with a character more agree where the piece with that
    character is left out.
    """
    length = F.length("line") - shorter

    def without(number: Column) -> Column:
        start, end = F.floor(length * number / PIECES).cast("int"), F.floor(length * (number + 1) / PIECES).cast("int")
        return F.xxhash64(length, number, F.substring(F.col("line"), F.lit(1), start),
                          F.substring(F.col("line"), end + shorter + 1, F.length("line")))

    return F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), without)


def letter_counts(letters: str) -> Column:
    """How often each of sixteen ASCII characters is in ``line``, four bits for each.

    A count modulo 8 is the place of a window on a run of four ones and four zeros.  So
    counts that differ by one differ in one bit, and those further apart in up to four.
    """
    def window(letter: str) -> Column:
        count = F.octet_length("line") - F.octet_length(F.replace(F.col("line"), F.lit(letter), F.lit("")))
        return F.call_function("shiftright", F.lit(0xF0F0), count % 8).bitwiseAND(F.lit(15)).cast("long")

    packed = F.lit(0).cast("long")
    for place, letter in enumerate(letters):
        packed = packed.bitwiseOR(F.shiftleft(window(letter), 4 * place))
    return packed


def sharing_lines(keyed: DataFrame) -> DataFrame:
    """The ``line_id`` of lines that have a key of ``reach`` in common with another line.

    The shared keys are few and stored first, so that Spark knows their size when it
    picks the join: as long as they are small, the other keys are not shuffled again.
    """
    keys = keyed.select("line_id", F.explode("reach").alias("key"))
    shared = keys.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).where("low != high")
    return keys.join(stored(shared.select("key"), "line-shared"), "key", "left_semi").select("line_id").distinct()


def meeting_pairs(texts: DataFrame, edits: int | None) -> DataFrame:
    """Pairs ``a, b`` of lines that can be within the allowed edits of each other."""

    def own(n: int) -> Column:
        return piece_keys(0) if n == 1 else segment_keys(n, False)

    def reach(n: int) -> Column:
        return F.concat(piece_keys(0), piece_keys(1)) if n == 1 else segment_keys(n, True)

    length = F.length("line")
    known = ["edits", *[f"count{k}" for k in range(len(COUNTED))]]
    sized = texts.withColumn("edits", allowed_edits(length, edits))
    index = sized.withColumn("class", length_class(length)).select(
        F.explode(_by_edits(length, edits, own)).alias("key"), F.col("line_id").alias("a"), *[F.col(c).alias(f"a_{c}") for c in known])
    probe = in_classes(sized, edits).select(
        F.explode(_by_edits(F.col("class"), edits, reach)).alias("b_key"), F.col("line_id").alias("b"), *[F.col(c).alias(f"b_{c}") for c in known])
    apart = sum((F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in known[1:]), F.lit(0))
    close = (F.col("key") == F.col("b_key")) & (F.col("a") != F.col("b")) & (apart <= 2 * F.least("a_edits", "b_edits"))
    return index.join(probe, close).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def line_links(docs: DataFrame, edits: int | None = None, min_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """Pairs ``a, b`` of different lines, by ``line_id``, within the edits that the shorter one allows."""
    lines = corpus_lines(docs).where(F.length("line") >= min_chars).select("line_id", "line")
    reach = _by_edits(F.col("class"), edits, lambda n: segment_keys(n, True))
    keyed = stored(in_classes(lines, edits).select("line_id", "class", reach.alias("reach")).distinct(), "line-keys")
    wanted = sharing_lines(keyed)
    texts = lines.join(wanted.hint("merge"), "line_id", "left_semi").distinct()
    texts = stored(texts.select("*", *[letter_counts(letters).alias(f"count{k}") for k, letters in enumerate(COUNTED)]), "line-texts")
    met = stored(meeting_pairs(texts, edits), "line-pairs")
    # Pairs are small and slow to compare: by size alone they would all go to a few tasks.
    met = met.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    texts = texts.select("line_id", "line")
    left, right = texts.toDF("a", "left_line"), texts.toDF("b", "right_line")
    one, other = F.col("left_line"), F.col("right_line")
    close = _by_edits(F.least(F.length(one), F.length(other)), edits, lambda n: F.levenshtein(one, other, n) >= 0)
    return met.join(left, "a").join(right, "b").where(close).select("a", "b")


def line_groups(docs: DataFrame, edits: int | None = None, min_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """One row for each line with a word: ``doc_id, line_no, group_id, n_links, kept``.

    ``n_links`` counts the different lines within ``edits`` of this one; linked lines
    and their links in turn form a group, and its first line by ``doc_id`` and
    ``line_no`` is kept.  Null texts, and lines of white space, have no rows; rows
    that repeat a ``doc_id`` are treated alike.
    """
    links = stored(line_links(docs, edits, min_chars), "line-links")
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    near = degree.join(connected_components(links), "node", "left")
    places = corpus_lines(docs).select("doc_id", "line_no", "line_id")
    member = stored(places.join(near, places["line_id"] == near["node"], "left").select(
        "doc_id", "line_no", F.coalesce("component", "line_id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "line-members")
    first = member.groupBy("group_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return member.join(first, "group_id").select(
        "doc_id", "line_no", "group_id", "n_links", F.struct("doc_id", "line_no").eqNullSafe(F.col("first")).alias("kept"))


def marked(places: str) -> Column:
    """A byte for each number from 0 to the last of the ascending ``places``: ``x`` for those listed, else ``-``.

    A byte is found by its number at once, however many there are.
    """
    def step(place: Column, i: Column) -> Column:
        before = F.when(i == 0, -1).otherwise(F.get(F.col(places), i - 1))
        return F.concat(F.repeat(F.lit("-"), place - before - 1), F.lit("x"))

    return F.array_join(F.transform(places, step), "").cast("binary")


def without_repeated_lines(docs: DataFrame, edits: int | None = None, min_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """``docs`` with each repeated line left only where it comes first.

    Lines of white space stay.  A document whose lines all came before keeps its
    row with what is left of its text; a null text stays null.
    """
    doc, marks = free_names(docs, "_doc", "_marks")
    groups = line_groups(docs, edits, min_chars).where(~F.col("kept"))
    dropped = groups.groupBy(F.col("doc_id").alias(doc)).agg(F.sort_array(F.collect_set("line_no")).alias("places"))
    joined = docs.join(dropped.select(doc, marked("places").alias(marks)), docs["doc_id"].eqNullSafe(F.col(doc)), "left")
    rest = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: F.substring(F.col(marks), i + 1, F.lit(1)) != F.lit(b"x")), "\n")
    return joined.select(*[(F.when(F.col(marks).isNull(), F.col("text")).otherwise(rest) if c == "text" else docs[c]).alias(c)
                           for c in docs.columns])


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of all documents with its group and whether it is the one that stays."""
    return line_groups(documents(spark, folder))
