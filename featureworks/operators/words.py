"""What a corpus teaches about its own words: glued words, misspelt words and compounds.

Words are runs of letters; an apostrophe between two letters belongs to its word.  All statistics
are counts over the whole corpus in lower case.  Tables of words are joined, never sent around, so
they may grow with the corpus; only the few words that make up a large share of all text are
handled apart, because their rows would all meet in one task.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

WORD = r"\p{L}+(?:'\p{L}+)*"
#: Words with at least this share of all occurrences are joined apart; there are at most 1 / SHARE.
SHARE = 0.001
#: How much more frequent a correction must be, and the lengths from which one and two edits count.
RATIO, ONE_EDIT, TWO_EDITS = 100, 5, 9


def words_of(text: Column) -> Column:
    """The words of a text in lower case, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"))


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: occurrences of each word over all texts."""
    return texts.select(F.explode(words_of(F.col(text))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


@F.pandas_udf(ArrayType(IntegerType()))
def _best_cut(words: pd.Series, counts: pd.Series, pieces: pd.Series, totals: pd.Series) -> pd.Series:
    """Lengths of the likeliest pieces of each word; null where it stays whole.

    With N occurrences in all, a piece of length s and count c weighs ``c * N**(s - 1)``, so products
    over whole words compare exactly as integers.
    """
    def cut(word: str, count: int, own: list[dict], total: int) -> list[int] | None:
        starts: dict[int, list[tuple[int, int]]] = {0: [(len(word), count)]}
        for piece in own:
            starts.setdefault(piece["start"] - 1, []).append((piece["size"], piece["n"]))
        # weight, fewer pieces, then longer pieces from the left
        best: dict[int, tuple[int, int, tuple[int, ...]]] = {len(word): (1, 0, ())}
        for start in sorted(starts, reverse=True):
            options = [(int(n) * int(total) ** (size - 1) * best[start + size][0], best[start + size][1] - 1,
                        (size, *best[start + size][2])) for size, n in starts[start] if start + size in best]
            if options:
                best[start] = max(options)
        return [*best[0][2]] if len(best[0][2]) > 1 else None

    return pd.Series([cut(*row) for row in zip(words, counts, pieces, totals)], dtype=object)


def glued_words(counts: DataFrame) -> DataFrame:
    """``word, cut``: words that are likelier several words written together, with the pieces' lengths.

    ``counts`` comes from :func:`word_counts`.  A word is cut where the product of its pieces' shares
    of all occurrences exceeds its own share.  If n words occur in all and the most frequent one m
    times, a piece of a word with count c needs a count of at least ``c * n / m``: this rules out most
    pieces, and all words above ``m * m / n``, before anything is joined.
    """
    total = counts.agg(F.sum("n").alias("_total"), F.max("n").alias("_most"))
    own = counts.crossJoin(F.broadcast(total))  # one row
    large = F.col("n").cast("decimal(19, 0)")
    pieces = own.where(large * F.col("_most") >= F.col("_total")).select(F.col("word").alias("piece"), F.col("n").alias("_n"))
    longest = pieces.agg(F.max(F.length("piece")).alias("_longest"))
    cuttable = (own.where((F.length("word") > 1) & (large * F.col("_total") <= F.col("_most").cast("decimal(19, 0)") * F.col("_most")))
                .crossJoin(F.broadcast(longest)))  # one row
    length = F.length("word")

    def sizes(start: Column) -> Column:
        rest = F.least(F.col("_longest"), length - start + 1)
        return F.transform(F.sequence(F.lit(1), rest), lambda size: F.struct(
            start.alias("start"), size.alias("size"), F.substr("word", start, size).alias("piece")))

    asked = (cuttable.select("*", F.inline(F.flatten(F.transform(F.sequence(F.lit(1), length), sizes))))
             .where(F.col("size") < length))
    found = (asked.join(pieces, "piece").groupBy("word", "n", "_total")
             .agg(F.collect_list(F.struct("start", "size", F.col("_n").alias("n"))).alias("_pieces")))
    return (found.select("word", _best_cut("word", "n", "_pieces", "_total").alias("cut")).where("cut is not null"))


def deletions(word: Column, times: int) -> Column:
    """The word and all it becomes when up to ``times`` characters are left out."""
    def shorter(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(w)),
                           lambda i: F.concat(F.substr(w, F.lit(1), i - 1), F.substr(w, i + 1)))

    once = F.array_distinct(shorter(word))
    found = F.array_append(once, word)
    return found if times == 1 else F.array_union(found, F.flatten(F.transform(once, shorter)))


def misspelt_words(counts: DataFrame) -> DataFrame:
    """``word, correction``: rare words close to a far more frequent one.

    ``counts`` comes from :func:`word_counts`.  Words within k edits share a form that each reaches by
    leaving out up to k characters, so candidates meet in a join on these forms; the edit distance
    then decides.  The nearest correction wins, then the most frequent, then the first in binary order.
    """
    length = F.length("word")
    known = counts.where((F.col("n") >= RATIO) & (length >= ONE_EDIT - 1))
    bounds = known.agg(F.max("n").alias("_most"), F.max(length).alias("_longest"))
    rare = (counts.crossJoin(F.broadcast(bounds))  # one row
            .where((length >= ONE_EDIT) & (length <= F.col("_longest") + 2) & (F.col("n") * RATIO <= F.col("_most"))))

    def forms(words: DataFrame, edits: int) -> DataFrame:
        return words.select("word", "n", F.explode(deletions(F.col("word"), edits)).alias("form"))

    pairs = None
    for edits, some, others in ((1, rare.where(length < TWO_EDITS), known.where(length <= TWO_EDITS)),
                                (2, rare.where(length >= TWO_EDITS), known.where(length >= TWO_EDITS - 2))):
        near = forms(others, edits).select("form", F.col("word").alias("correction"), F.col("n").alias("_n"))
        met = (forms(some, edits).join(near, "form").where(F.col("_n") >= F.col("n") * RATIO)
               .select("word", "correction", "_n", F.levenshtein("word", "correction").alias("_edits"))
               .where(F.col("_edits").between(1, edits)))
        pairs = met if pairs is None else pairs.unionAll(met)
    first = F.min(F.struct("_edits", -F.col("_n"), "correction"))
    return pairs.groupBy("word").agg(first["correction"].alias("correction"))


@F.pandas_udf(StructType([StructField("text", StringType()), StructField("n", LongType())]))
def _rewrite(texts: pd.Series, changes: pd.Series) -> pd.DataFrame:
    """Texts with their words replaced; changes are new words, or lengths of pieces to set apart."""
    pattern = regex.compile(WORD)

    def one(text: str, own: list[dict]) -> tuple[str, int]:
        new = {change["word"]: change for change in own}
        n = 0

        def change(match: regex.Match) -> str:
            nonlocal n
            word = match.group()
            found = new.get(word.lower())
            if found is None:
                return word
            n += 1
            if found["cut"] is None:
                correction = found["correction"]
                return correction[0].upper() + correction[1:] if word[0].isupper() else correction
            pieces, start = [], 0
            for size in found["cut"]:
                pieces.append(word[start:start + size])
                start += size
            return " ".join(pieces)

        return pattern.sub(change, text), n

    return pd.DataFrame([(text, 0) if own is None else one(text, own) for text, own in zip(texts, changes)],
                        columns=["text", "n"])


def rewrite_words(texts: DataFrame, counts: DataFrame, changes: DataFrame, name: str) -> DataFrame:
    """``texts`` (row, text and other columns) with words changed, and the number of changes ``name``.

    ``changes`` has ``word`` and either ``cut``, lengths of pieces to set apart, or ``correction``, a new
    word, which takes over a capital at the start.  ``row`` is unique.
    """
    for column, kind in (("cut", "array<int>"), ("correction", "string")):
        if column not in changes.columns:
            changes = changes.withColumn(column, F.lit(None).cast(kind))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = [r.word for r in counts.where(F.col("n") >= max(1, total * SHARE)).select("word").collect()]
    used = texts.select("row", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
    is_common = F.col("word").isin(common)
    # at most 1 / SHARE words are common
    found = (used.where(~is_common).join(changes, "word")
             .unionByName(used.where(is_common).join(F.broadcast(changes.where(is_common)), "word")))
    found = found.groupBy("row").agg(F.collect_list(F.struct("word", "cut", "correction")).alias("_changes"))
    rewritten = texts.join(found, "row", "left").withColumn("_new", _rewrite("text", "_changes"))
    return (rewritten.withColumn("text", F.col("_new.text")).withColumn(name, F.col("_new.n"))
            .drop("_new", "_changes"))


def compounds(texts: DataFrame, text: str = "text") -> DataFrame:
    """``first, second, n_apart, n_dashed, n_dotted, n_joined, score``: pairs written in several ways.

    Neighbours stand beside each other with one space, dash or dot between them.  The score is the
    log-likelihood ratio of the pair against independent neighbours, negative for pairs rarer than that.
    """
    parts = F.regexp_extract_all(F.lower(F.col(text)), F.lit(rf"({WORD}|[^\p{{L}}]+)"))
    placed = texts.select(parts.alias("p")).where(F.size("p") > 2)
    threes = F.transform(F.sequence(F.lit(1), F.size("p") - 2), lambda i: F.struct(
        F.element_at("p", i).alias("first"), F.element_at("p", i + 1).alias("gap"), F.element_at("p", i + 2).alias("second")))
    near = placed.select(F.inline(F.filter(threes, lambda t: t["gap"].isin(" ", "-", ".")
                                           & t["first"].rlike(r"^\p{L}") & t["second"].rlike(r"^\p{L}"))))
    ways = {"n_apart": " ", "n_dashed": "-", "n_dotted": "."}
    pairs = near.groupBy("first", "second").agg(F.count("*").alias("both"),
                                                *[F.count_if(F.col("gap") == c).alias(n) for n, c in ways.items()])
    joined = word_counts(texts, text).select(F.col("word").alias("_word"), F.col("n").alias("n_joined"))
    kept = (pairs.where("n_apart > 0").join(joined, F.concat("first", "second") == F.col("_word"), "left")
            .withColumn("n_joined", F.coalesce("n_joined", F.lit(0))).where("n_dashed + n_dotted + n_joined > 0"))
    firsts = pairs.groupBy("first").agg(F.sum("both").alias("a"))
    seconds = pairs.groupBy("second").agg(F.sum("both").alias("b"))
    total = pairs.agg(F.sum("both").alias("t"))
    kept = kept.join(firsts, "first").join(seconds, "second").crossJoin(F.broadcast(total))  # one row
    a, b, t, k = (F.col(c).cast("double") for c in ("a", "b", "t", "both"))
    cells = [(k, a * b), (a - k, a * (t - b)), (b - k, (t - a) * b), (t - a - b + k, (t - a) * (t - b))]
    score = 2 * sum(F.when(n > 0, n * F.ln(n * t / e)).otherwise(0.0) for n, e in cells)
    return kept.select("first", "second", *ways, "n_joined", F.when(k * t < a * b, -score).otherwise(score).alias("score"))
