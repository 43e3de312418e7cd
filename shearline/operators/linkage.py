"""People who signed up again under another phone and a misspelt name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shearline.operators.common import materialise
from shearline.operators.components import connected_components


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """The letters and digits of each name, without accents."""

    def plain(name: str | None) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", name or "") if c.isalnum())

    return names.map(plain)


def _length_of_part(length: str, parts: str, number: str) -> str:
    return f"(({number} + 1) * {length} div {parts} - {number} * {length} div {parts})"


def _code() -> Column:
    """A number for each birth date and name: a bit per letter over 32 bits of a hash.

    The bit of a letter (modulo 32) is set if the letter occurs an odd number of times.  One edit
    changes at most two of these bits, so names with few edits between them differ in few.
    """
    flip = "(seen, letter) -> seen ^ shiftleft(1L, 32 + ascii(letter) % 32)"
    return F.expr(f"aggregate(split(name, ''), 0L, {flip}) | (hash(birth_date, name) & 4294967295L)")


def similar_names(people: DataFrame, letters_per_edit: int = 10) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose birth dates are equal and whose names differ by few edits.

    ``people`` has ``id``, ``birth_date`` and ``name``, one row for each date and name.  As many
    edits are allowed as the longer name has times ``letters_per_edit`` letters.  Cutting a name into one part more than there
    may be edits leaves at least one part unchanged in the other name, hardly moved.  Those
    parts are the keys on which names meet, so people born on one day are not all compared.

    A name has many parts, so what meets are hashes, which are small to shuffle.  The names
    themselves are fetched, and compared exactly, only for pairs whose letters may fit.
    """
    named = people.filter("birth_date IS NOT NULL AND name <> ''").withColumns(
        {"size": F.char_length("name"), "code": _code()}
    )
    # The shorter name of a pair is cut, for every number of edits that a longer one may allow.
    edits = F.explode(F.sequence(F.expr(f"size div {letters_per_edit}"), F.expr(f"size div {letters_per_edit - 1}"))).alias("edits")
    cut = named.select("*", edits).select("*", F.explode(F.expr("sequence(0, edits)")).alias("number"))
    start, part_size = "(number * size div (edits + 1))", _length_of_part("size", "(edits + 1)", "number")
    key = F.hash("birth_date", *(F.col(c).cast("int") for c in ("size", "edits", "number")), "part").alias("key")
    shorter = cut.withColumn("part", F.expr(f"substring(name, {start} + 1, {part_size})"))
    shorter = shorter.select(key, F.col("code").alias("code_a"), "edits")

    # The longer name shows each part at the same place, or moved by what edits before it allow.
    longer = named.withColumn("edits", F.expr(f"size div {letters_per_edit}")).withColumnRenamed("size", "own_size")
    longer = longer.select("*", F.explode(F.expr("sequence(greatest(1, own_size - edits), own_size)")).alias("size"))
    longer = longer.select("*", F.explode(F.expr("sequence(0, edits)")).alias("number"))
    least = "greatest(-number, own_size - size - (edits - number))"
    most = "least(number, own_size - size + (edits - number))"
    longer = longer.filter(f"{least} <= {most}").select("*", F.explode(F.expr(f"sequence({least}, {most})")).alias("moved"))
    longer = longer.filter(f"{start} + moved >= 0")
    longer = longer.withColumn("part", F.expr(f"substring(name, {start} + moved + 1, {part_size})"))
    longer = longer.select(key, F.col("code").alias("code_b"))

    fits = "code_a <> code_b AND bit_count(shiftrightunsigned(code_a ^ code_b, 32)) <= 2 * edits"
    # The parts are many more than the names that Spark judges their size by: never broadcast them.
    met = shorter.join(longer.hint("merge"), "key").filter(fits).select("code_a", "code_b").distinct()
    first, second = (
        named.select(*(F.col(c).alias(f"{c}_{end}") for c in ("code", "id", "birth_date", "name", "size"))) for end in "ab"
    )
    close = F.levenshtein("name_a", "name_b") <= F.expr(f"greatest(size_a, size_b) div {letters_per_edit}")
    pairs = met.join(first, "code_a").join(second, "code_b").filter((F.col("birth_date_a") == F.col("birth_date_b")) & close)
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).filter("a <> b").distinct()


def customer_record_linkage(customers: DataFrame) -> DataFrame:
    """``(customer_id, person_id, phones)``: which phones belong to one person.

    Sign-ups are alike if their phones are equal, or their birth dates and nearly their names,
    and a chain of alike sign-ups is one person, named by the lowest phone.  Equal names with one
    birth date meet once for all their phones, so repeated sign-ups add no pairs.
    """
    known = customers.filter((F.col("customer_id") != "")).select("customer_id", "birth_date", plain_name("name").alias("name"))
    known = materialise(known.distinct(), "signups")
    names = known.filter("birth_date IS NOT NULL AND name <> ''").groupBy("birth_date", "name").agg(F.min("customer_id").alias("id"))
    names = materialise(names, "names")
    own = known.join(names, ["birth_date", "name"]).select(F.col("customer_id").alias("a"), F.col("id").alias("b"))
    people = materialise(connected_components(own.union(similar_names(names))), "people")
    person: Column = F.coalesce("component", "customer_id")
    linked = known.select("customer_id").distinct().join(people, F.col("customer_id") == F.col("vertex"), "left")
    linked = linked.select("customer_id", person.alias("person_id"))
    sizes = linked.groupBy("person_id").agg(F.count("*").alias("phones"))
    return linked.join(sizes, "person_id").select("customer_id", "person_id", "phones")
