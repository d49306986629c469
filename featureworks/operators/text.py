"""Jobs over a table of texts: statistics, vocabularies, sequences,
duplicate groups, and learned token normalisation.

Cleaning is a narrow projection (no shuffle).  Vocabulary counting is a
partial aggregate over exploded tokens; ids are assigned with the
range-partitioned global rank, so a huge vocabulary never sits in one task.
Sequence encoding joins tokens to the vocabulary, which is bounded by the
vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions import text as T
from featureworks.operators.ordering import global_row_number


def text_stats(df: DataFrame, key: str, text: str) -> DataFrame:
    """Per text: words, upper-case letters, letters, decimal digits, length
    in code points, and length per word, upper-case letter and letter."""
    t = F.coalesce(F.col(text), F.lit(""))
    length = F.length(t)
    out = df.select(key,
                    T.whitespace_words(t).alias("n_words"),
                    F.regexp_count(t, F.lit("\\p{Lu}")).cast("int").alias("n_upper"),
                    F.regexp_count(t, F.lit("\\p{L}")).cast("int").alias("n_letters"),
                    F.regexp_count(t, F.lit("\\p{Nd}")).cast("int").alias("n_digits"),
                    length.cast("int").alias("length"))

    def per(c: str):
        return F.when(F.col(c) != 0, F.col("length") / F.col(c))

    return out.select("*", per("n_words").alias("len_per_word"),
                      per("n_upper").alias("len_per_upper"),
                      per("n_letters").alias("len_per_letter"))


def length_stats(df: DataFrame, text: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles (linear
    interpolation) of word counts.  Word counts have few distinct values, so
    the exact percentile buffer stays small even over huge tables."""
    words = df.select(T.whitespace_words(F.col(text)).alias("w"))
    return words.agg(
        F.count(F.lit(1)).alias("n"), F.avg("w").alias("mean"), F.stddev_samp("w").alias("std"),
        F.min("w").cast("long").alias("min"),
        F.percentile("w", 0.25).alias("q25"), F.percentile("w", 0.5).alias("q50"),
        F.percentile("w", 0.75).alias("q75"), F.max("w").cast("long").alias("max"))


def vocabulary(df: DataFrame, text: str, size: int = 90000) -> DataFrame:
    """Token counts of normalised, lower-cased text; ids from 1 by falling
    count (ties by token in binary order); only ids below ``size`` kept."""
    toks = df.select(F.explode(T.tokens(F.lower(T.normalize_unicode(F.col(text))))).alias("token"))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    ranked = global_row_number(counts, None, ["count", "token"], descending=[True, False],
                               name="_id", total_name="_n")
    return (ranked.where(F.col("_id") < size)
            .select("token", F.col("_id").cast("int").alias("id"), "count"))


def encode_sequences(df: DataFrame, key: str, text: str, vocab: DataFrame, length: int = 72
                     ) -> DataFrame:
    """Token ids in text order with unknown tokens dropped, the last
    ``length`` kept and zeros padded on the left."""
    toks = df.select(key, F.posexplode(T.tokens(F.lower(T.normalize_unicode(F.col(text)))))
                     .alias("pos", "token"))
    ids = toks.join(vocab.select("token", "id"), "token", "inner")
    seq = (ids.groupBy(key)
           .agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("_s"))
           .select(key, F.transform("_s", lambda x: x["id"]).alias("_ids")))
    full = df.select(key).join(seq, key, "left").withColumn(
        "_ids", F.coalesce("_ids", F.array().cast("array<int>")))
    n = F.size("_ids")
    tail = F.when(n > length, F.slice("_ids", n - length + 1, length)).otherwise(F.col("_ids"))
    pad = F.array_repeat(F.lit(0), F.greatest(F.lit(length) - F.size(tail), F.lit(0)))
    return full.select(key, F.concat(pad, tail).alias("ids"))


def pool_vectors(df: DataFrame, key: str, text: str, vocab: DataFrame, vectors: DataFrame) -> DataFrame:
    """``key, n_known, features``: the mean and then the maximum of the vectors of a text's tokens.

    ``vectors`` (id, vector) belong to the vocabulary's ids.  Tokens without a whole vector are
    skipped and a repeated token counts each time; ``features`` is null where none is left.  Every
    task gets the vocabulary's vectors, as many as its size allows, so no text is shuffled."""
    known = (vocab.select("token", "id").join(vectors.where(~F.exists("vector", F.isnull)), "id")
             .select("token", F.col("vector").cast("array<double>").alias("vector")).toPandas())
    shared = df.sparkSession.sparkContext.broadcast(
        ({token: own.tolist() for token, own in known.groupby("token").indices.items()}, np.array(known["vector"].tolist())))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, rows = shared.value
        for batch in batches:
            sizes, features = [], []
            for tokens in batch["tokens"]:
                found = [i for t in (() if tokens is None else tokens) for i in numbers.get(t, ())]
                ids, times = np.unique(np.array(found, np.int64), return_counts=True)
                sizes.append(len(found))
                features.append(np.append(times @ rows[ids] / len(found), rows[ids].max(axis=0)) if found else None)
            yield pd.DataFrame({key: batch[key], "n_known": sizes, "features": features})

    tokens = T.tokens(F.lower(T.normalize_unicode(F.col(text)))).alias("tokens")
    return df.select(key, tokens).mapInPandas(
        pool, f"`{key}` {df.schema[key].dataType.simpleString()}, n_known long, features array<double>")


def duplicate_groups(df: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """Groups of rows whose normalised text is identical (two or more keys):
    size, sorted keys and the number labelled 1."""
    norm = df.select(key, label, T.normalize_unicode(F.col(text)).alias("text"))
    return (norm.groupBy("text")
            .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(key)).alias("qids"),
                 F.count_if(F.col(label) == 1).alias("n_insincere"))
            .where(F.col("n") >= 2))


SELF_MARKERS = ["<self>", "sil"]
END_MARKER = "<eos>"


def token_pairs(pairs: DataFrame) -> DataFrame:
    """Written/spoken pairs with end markers dropped and 'unchanged' markers
    (``<self>``, ``sil`` or NULL) resolved to the written form."""
    kept = pairs.where(F.col("before") != END_MARKER)
    return kept.withColumn("after", F.when(F.col("after").isNull()
                                           | F.col("after").isin(SELF_MARKERS),
                                           F.col("before")).otherwise(F.col("after")))


def token_map(pairs: DataFrame) -> DataFrame:
    """Most frequent spoken form per (class, written token) and per written
    token (class NULL), ties by spoken form; with row and change counts."""
    p = token_pairs(pairs)
    counts = (p.groupBy("class", "before", "after").agg(F.count(F.lit(1)).alias("c")))
    per_class = counts.where(F.col("class").isNotNull())
    per_token = (counts.groupBy("before", "after").agg(F.sum("c").alias("c"))
                 .withColumn("class", F.lit(None).cast("string")))
    both = per_class.unionByName(per_token)
    w = Window.partitionBy("class", "before").orderBy(F.col("c").desc(), F.col("after"))
    changed = F.when(F.col("after") != F.col("before"), F.col("c")).otherwise(0)
    ranked = (both.withColumn("_r", F.row_number().over(w))
              .withColumn("n", F.sum("c").over(Window.partitionBy("class", "before")))
              .withColumn("n_changed", F.sum(changed).over(Window.partitionBy("class", "before"))))
    return ranked.where(F.col("_r") == 1).select("class", "before", "after", "n", "n_changed")


# Superscript and subscript digits and the ASCII digits they stand for.
SCRIPT_DIGITS_FROM = "⁰¹²³⁴⁵⁶⁷⁸⁹₀₁₂₃₄₅₆₇₈₉"
SCRIPT_DIGITS_TO = "01234567890123456789"
# Units written after a number and their spoken forms.
UNITS = {"%": "percent", "cm": "centimeters", "g": "grams", "kg": "kilograms", "km": "kilometers",
         "l": "liters", "m": "meters", "mm": "millimeters", "m2": "square meters", "t": "tonnes"}


def normalize_tokens(tokens: DataFrame, maps: DataFrame) -> DataFrame:
    """Spoken form per token: the (class, token) map, else the token map, else a lexicon (each digit
    spoken by the token map, then the unit if there is one), else unchanged.

    Both maps are asked for the token as written and then with plain digits in place of
    superscripts and subscripts.  ``source`` names the rule that answered."""
    plain = F.translate("before", SCRIPT_DIGITS_FROM, SCRIPT_DIGITS_TO)
    j = tokens.withColumn("_plain", plain)
    by_class = maps.where("class is not null").select("class", "before", "after")
    by_token = maps.where("class is null").select("before", "after")
    for name, table, keys, form in (("_c1", by_class, ["class"], "before"), ("_c2", by_class, ["class"], "_plain"),
                                    ("_t1", by_token, [], "before"), ("_t2", by_token, [], "_plain")):
        j = j.join(table.withColumnsRenamed({"before": form, "after": name}), [*keys, form], "left")
    digits = (by_token.where(F.col("before").rlike("^[0-9]$"))
              .agg(F.map_from_entries(F.collect_list(F.struct("before", "after"))).alias("_digits")))
    j = j.crossJoin(F.broadcast(digits))  # one row: at most ten digit words

    measure = f"^([0-9]+?) ?({'|'.join(sorted(UNITS, key=len, reverse=True))})?$"
    number, unit = F.regexp_extract("_plain", measure, 1), F.regexp_extract("_plain", measure, 2)
    unit_words = F.create_map(*[F.lit(x) for pair in UNITS.items() for x in pair])
    spoken = F.transform(F.split(number, ""), lambda d: F.coalesce(F.element_at("_digits", d), d))
    lexicon = F.when(number != "", F.concat_ws(" ", spoken, F.element_at(unit_words, unit)))
    in_class, in_tokens = F.coalesce("_c1", "_c2"), F.coalesce("_t1", "_t2")
    source = (F.when(in_class.isNotNull(), "class").when(in_tokens.isNotNull(), "token")
              .when(lexicon.isNotNull(), "lexicon").otherwise("unchanged"))
    return j.select("sentence_id", "token_id",
                    F.concat_ws("_", F.col("sentence_id").cast("string"),
                                F.col("token_id").cast("string")).alias("id"),
                    "class", "before", F.coalesce(in_class, in_tokens, lexicon, "before").alias("after"),
                    source.alias("source"))


ONES = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve",
        "thirteen", "fourteen", "fifteen", "sixteen", "seventeen", "eighteen", "nineteen"]
TENS = ["twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
# Units beside other words and their spoken forms.
MEASURES = {"km": "kilometers", "kg": "kilograms", "cm": "centimeters", "m": "meters", "lb": "pounds", "dr": "doctor",
            "km2": "square kilometers", "m²": "square meters", "%": "percent"}


def number_words(number: Column) -> Column:
    """A whole number from 0 to 9999 in English words, without "and" or hyphens."""
    def word(words: list[str], place: Column) -> Column:
        return F.get(F.array(*[F.lit(w) for w in words]), place.cast("int"))

    rest = number % 100
    small = (F.when(rest >= 20, F.concat_ws(" ", word(TENS, F.floor(rest / 10) - 2),
                                            F.when(rest % 10 > 0, word(ONES, rest % 10))))
             .when(rest > 0, word(ONES, rest)))
    hundreds, thousands = F.floor(number / 100) % 10, F.floor(number / 1000)
    return F.when(number == 0, ONES[0]).otherwise(F.concat_ws(
        " ", F.when(thousands > 0, F.concat(word(ONES, thousands), F.lit(" thousand"))),
        F.when(hundreds > 0, F.concat(word(ONES, hundreds), F.lit(" hundred"))), small))


def speak_parts(written: Column) -> Column:
    """A token spoken part by part: numbers up to 9999 in words, and units unless they stand alone."""
    parts = F.split(F.regexp_replace(written, "^([0-9]+),([0-9]+)$", "$1$2"), " ")
    units = F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair])

    def speak(part: Column) -> Column:
        digits = F.regexp_extract(part, "^0*([0-9]{1,4})$", 1)
        return (F.when(digits != "", number_words(digits.try_cast("int")))
                .otherwise(F.coalesce(F.when(F.size(parts) > 1, F.try_element_at(units, part)), part)))

    return F.array_join(F.transform(parts, speak), " ")


def normalization_accuracy(taught: DataFrame, held: DataFrame) -> DataFrame:
    """Per class of the ``held`` pairs, how many tokens the maps learned from ``taught`` know and how
    many are spoken as they should be.  Equal pairs are counted before the maps are joined."""
    maps = token_map(taught)
    by_class = maps.where("class is not null").select("class", "before", F.col("after").alias("_class"))
    by_token = maps.where("class is null").select("before", F.col("after").alias("_token"))
    pairs = token_pairs(held).groupBy("class", "before", "after").agg(F.count("*").alias("n"))
    known = F.coalesce("_class", "_token")
    right = F.coalesce(known, speak_parts(F.col("before"))) == F.col("after")
    return (pairs.join(by_class, ["class", "before"], "left").join(by_token, "before", "left")
            .groupBy("class").agg(F.sum("n").alias("n"),
                                  F.sum(F.when(known.isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
                                  F.sum(F.when(right, F.col("n")).otherwise(0)).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n")))
