"""Linking sign-ups of one person, against brute force.  All names and phones are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from shearline.operators.linkage import customer_record_linkage, similar_names

SCHEMA = "customer_id string, name string, birth_date date"
NAMES = ["ANA MARIA DA SILVA", "JOSÉ DOS SANTOS", "ZÉ", "MARIA APARECIDA DE OLIVEIRA SOUZA E CASTRO FIGUEIREDO", "ANNA", "JOAO PEDRO ALVES"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name: str | None) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", name or "") if c.isalnum())


def brute_force(rows: list[tuple]) -> set[tuple]:
    rows = [(c, plain(name), born) for c, name, born in rows if c]
    person = {c: c for c, *_ in rows}
    changed = True
    while changed:
        changed = False
        for a, name_a, born_a in rows:
            for b, name_b, born_b in rows:
                if person[a] > person[b] and name_a and name_b and born_a and born_a == born_b:
                    if 10 * edits(name_a, name_b) <= max(len(name_a), len(name_b)):
                        person[a], changed = person[b], True
        for c, *_ in rows:
            while person[person[c]] != person[c]:
                person[c], changed = person[person[c]], True
    return {(c, p, list(person.values()).count(p)) for c, p in person.items()}


def misspelt(name: str, rng: random.Random, n: int) -> str:
    for _ in range(n):
        at = rng.randrange(len(name))
        name = name[:at] + rng.choice(["", "X", "É" + name[at], name[at].lower()]) + name[at + 1 :]
    return name


def test_linkage_matches_brute_force(spark):
    rng = random.Random(6)
    days = [dt.date(1990, 5, 1), dt.date(1985, 2, 3), None]
    rows = [(f"{i:03}", misspelt(rng.choice(NAMES), rng, rng.randrange(5)), rng.choice(days)) for i in range(150)]
    rows += [("200", None, days[0]), ("201", "", days[0]), ("202", "-", days[0]), (None, NAMES[0], days[0]), ("", NAMES[0], days[0])]
    rows += [("001", NAMES[2], days[1]), rows[5], ("203", unicodedata.normalize("NFD", NAMES[1]), days[0])]
    found = [tuple(r) for r in customer_record_linkage(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)


def test_misspelt_second_signups_are_found(spark):
    rng = random.Random(7)
    syllables = ["MA", "RI", "JO", "AN", "DRE", "LU", "CI", "FER", "NAN", "DA", "PAU", "LO", "TER", "ZA"]
    people = [("".join(rng.choices(syllables, k=8)), dt.date(1980, 1, 1) + dt.timedelta(rng.randrange(60))) for _ in range(1500)]
    rows = [(f"1{i:05}", name, born) for i, (name, born) in enumerate(people)]
    rows += [(f"9{i:05}", name[:2] + name[3:], born) for i, (name, born) in enumerate(people) if i % 10 == 7]
    person = {r["customer_id"]: r["person_id"] for r in customer_record_linkage(spark.createDataFrame(rows, SCHEMA)).collect()}
    planted = {c for c in person if c[0] == "9"}
    assert all(person[c] == "1" + c[1:] for c in planted)
    assert sum(c != p for c, p in person.items()) == len(planted)


def test_parts_meet_as_numbers_and_are_never_broadcast(spark):
    people = spark.createDataFrame([("1", NAMES[0], dt.date(1990, 5, 1))], "id string, name string, birth_date date")
    plan = similar_names(people)._jdf.queryExecution().executedPlan().toString()
    sides = [line for line in plan.splitlines() if "Exchange hashpartitioning(key#" in line]
    assert "SortMergeJoin [key#" in plan and len(sides) == 2
