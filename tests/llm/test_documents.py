"""Corpus operators on small tables with odd rows, against brute force or exact round trips.

All texts, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
import xxhash

from shearline.llm import (
    fingerprints,
    mixing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    simhash_dedup,
    substring_dedup,
    texts,
    token_counts,
    url_filter,
)
from shearline.operators import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    vocabulary = ["river", "stone", "the", "of", "market", "été", "Straße", "walked", "evening", "garden,", "and", "quiet."]
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "s", str(rng.randrange(99))]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(99, 60)
    rows = [prose(i, 80) for i in range(12)]
    rows += [rows[0], rows[0], rows[1] + " end", None, "", " \n\t ", "word", "x" * 200_000]
    rows += [prose(30, 20) + " " + shared, shared + "\n" + prose(31, 50), prose(32, 12_000)]
    table = [(i * 7, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(rows)]
    return spark.createDataFrame(table, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def by_id(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(values: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {key: key for key in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_match_brute_force(docs, by_id):
    found = {r["doc_id"]: r for r in simhash_dedup.near_duplicates(docs).collect()}
    expected = {key: _fingerprint(text) for key, text in by_id.items()}
    assert {key: int(row["fingerprint"], 16) for key, row in found.items()} == expected
    assert {key: row["component_id"] for key, row in found.items()} == _groups(expected, 4)


@pytest.mark.parametrize("max_bits", [3, 4])
def test_dense_groups_give_the_same_components(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0}
    for _ in range(150):
        values.add(rng.choice(sorted(values)) ^ sum(1 << rng.randrange(63) for _ in range(rng.randrange(1, 7))))
    frame = spark.createDataFrame([(v,) for v in values], "fp long").cache()
    expected = _groups({v: v for v in values}, max_bits)
    for dense in (5, 5_000):
        found = components.connected_components(simhash_dedup.links(frame, max_bits, dense=dense))
        labels = {v: v for v in values} | {r["vertex"]: r["component"] for r in found.collect()}
        assert labels == expected


def test_one_document_of_each_group_stays(docs, by_id):
    kept = simhash_dedup.drop_near_duplicates(docs.union(docs.filter("doc_id = 0")))
    expected = {key for key, label in _groups({k: _fingerprint(t) for k, t in by_id.items()}, 4).items() if key == label}
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(expected)


def test_each_group_keeps_one_document_when_keys_repeat(spark):
    first, second, third = prose(1, 80), prose(2, 80), prose(3, 80)
    # Key 2 stands for the second text's group and the third's, and is a copy in the first's.
    rows = [(1, first), (2, first), (2, second), (2, second), (3, second), (2, third), (4, third), (5, prose(4, 80))]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(1, first), (2, second), (2, third), (5, prose(4, 80))])


def test_repeated_passages_match_brute_force(docs, by_id):
    words = {key: text.encode().split() for key, text in by_id.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    for row in substring_dedup.remove_repeats(docs).collect():
        own, covered = words[row["doc_id"]], set()
        for i in range(len(own) - 34):
            if seen[tuple(own[i : i + 35])] > 1:
                covered |= set(range(i, i + 35))
        kept = b" ".join(w for i, w in enumerate(own) if i not in covered).decode()
        assert (row["n_words"], row["n_removed"], row["text"]) == (len(own), len(covered), kept)


def test_repeated_passages_of_rows_without_a_key_of_their_own(spark):
    shared, clean = prose(99, 40), prose(5, 90)
    rows = [(None, f"{shared} one"), (None, f"two {shared}"), (7, f"three {shared}"), (7, clean)]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["text"]) for r in found} == {(None, "one"), (None, "two"), (7, "three"), (7, clean)}


def test_fingerprints_of_texts_and_of_edited_texts(docs, by_id):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_report(docs).collect()}
    order = sorted(by_id, reverse=True)
    assert set(rows) == set(order)
    for key, following in zip(order, order[1:] + order[:1]):
        row, other = int(rows[key]["fingerprint"], 16), int(rows[following]["fingerprint"], 16)
        assert rows[key]["near_next"] == pytest.approx(1 - (row ^ other).bit_count() / 64)
    assert rows[0]["fingerprint"] == rows[12 * 7]["fingerprint"] and by_id[0] == by_id[12 * 7]


def test_fingerprint_search_finds_all_pairs(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(62) for _ in range(30)]
    values += [v ^ sum(1 << rng.randrange(62) for _ in range(rng.randrange(1, 6))) for v in values]
    found = fingerprints.near_fingerprints(spark.createDataFrame([(v,) for v in set(values)], "fp long"), 3).collect()
    expected = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    assert {(r["a"], r["b"]) for r in found} == expected and len(found) == len(expected)


def test_personal_data_spans():
    text = "mail a.b@mail.example.com, host 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111 +1 (555) 010-9999."
    spans = [(s.kind, text[s.start : s.end]) for s in pii.find_spans(text)]
    assert spans == [
        ("email", "a.b@mail.example.com"),
        ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert [s.kind for s in pii.find_spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert pii.find_spans("IBAN GB83 WEST 1234 5698 7654 32") == []
    assert pii.find_spans("9" * 300_000 + "a" * 300_000 + "@" + ".1" * 3) == []


# The account numbers are made up for the test.
@pytest.mark.parametrize(
    "text, accounts",
    [
        ("ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", ["ES91 2100 0418 4502 0005 1332"]),
        ("AT611904300234573201 2024 1234 END", ["AT611904300234573201"]),
        ("BE68 5390 0754 7034 ES91 2100 0418 4502 0005 1332", ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332"]),
        ("AB12 3456 7890 ES91 2100 0418 4502 0005 1332 EUR", ["ES91 2100 0418 4502 0005 1332"]),
        ("ES92 2100 0418 4502 0005 1332 BIC", []),
    ],
)
def test_account_numbers_end_before_the_next_word(text, accounts):
    assert [text[s.start : s.end] for s in pii.find_spans(text) if s.kind == "iban"] == accounts


def test_redaction_updates_text_and_length(spark):
    rows = [(1, "write to x@y.example now", "en", "s", 24), (2, None, None, None, None)]
    found = pii.redact_pii(spark.createDataFrame(rows, SCHEMA), length="n_chars").orderBy("doc_id").collect()
    assert (found[0]["text"], found[0]["n_chars"]) == ("write to <email> now", 20)
    assert found[1]["text"] is None


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 9), "en", [None, "a", "b", "c"][min(3, i % 7)], 0) for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    targets = mixing.source_targets(mixing.cyclic_weights(mixing.source_sizes(docs)))
    sources = targets.collect()
    total = sum(r["source_size"] for r in sources)
    assert sum(r["target"] for r in sources) == pytest.approx(1.5 * total)
    assert all(r["target"] <= 2 * r["source_size"] for r in sources)
    open_levels = {round(r["target"] / r["weight"], 6) for r in sources if r["target"] < 2 * r["source_size"] - 1e-6}
    assert len(open_levels) <= 1
    taken = Counter()
    for row in mixing.mix(docs, targets).collect():
        taken[row["source"]] += len(row["text"].split())
    for row in sources:
        assert taken[row["source"]] == pytest.approx(row["target"], rel=0.01)


def test_mix_of_few_uneven_documents_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.paretovariate(0.8) * 20), "en", f"s{i % 6}", 0) for i in range(150)]
    largest = Counter()
    for _, text, _, source, _ in rows:
        largest[source] = max(largest[source], len(text.split()))
    docs = spark.createDataFrame(rows, SCHEMA)
    taken, targets = Counter(), {}
    for row in mixing.mixed_sizes(docs).join(docs.select("doc_id", "source"), "doc_id").collect():
        taken[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
        assert row["taken"] <= 2 * row["size"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.05 * target, largest[source])


def test_packing_round_trip(docs, by_id):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(texts.tokenizer_file(packing.VOCABULARY))
    rows = packing.pack_documents(docs, capacity=256).collect()
    ids, places = {}, {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert len(row["ids"]) == row["length"] <= 256
        assert row["start"] == len(ids.setdefault(row["doc_id"], []))
        ids[row["doc_id"]] += row["ids"]
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert ids == {key: tokenizer.encode(text, add_special_tokens=False).ids + [1] for key, text in by_id.items()}
    for pieces in places.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 256


def test_sections_add_up_to_the_document(docs, by_id):
    encoder = token_counts.DocumentEncoder(texts.tokenizer_file(token_counts.VOCABULARY))
    found = Counter()
    for row in token_counts.section_tokens(docs).collect():
        found[row["doc_id"]] += row["tokens"]
    assert dict(found) == {key: len(encoder.encoding.encode_ordinary(text)) for key, text in by_id.items()}


@pytest.mark.parametrize("text", ["a  b", "a   b", " a ", "a \n b", "\n \nb", "é\n\n\nx", "a\u00a0 b  ", "日本\n語"])
def test_token_ends_match_the_whole_encoding(text):
    encoder = token_counts.DocumentEncoder(texts.tokenizer_file(token_counts.VOCABULARY))
    ends, at = [], 0
    for token in encoder.encoding.encode_ordinary(text):
        at += len(encoder.encoding.decode_single_token_bytes(token))
        ends.append(at)
    assert encoder.token_ends(text.encode()).tolist() == ends


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    urls = ["http://a.example.org/es/1", "HTTP://Example.ORG/en?x=/es/", "http://notexample.org/es/", "x://com/de/", "org/", None, "http://a.com#/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = url_filter.filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert [(r["rule"], r["verdict"]) for r in found.orderBy("page_id").collect()] == [
        ("example.org/es/", "block"),
        ("org/", "allow"),
        ("org/", "allow"),
        ("com/de/", "block"),
        (None, "allow"),
        (None, "allow"),
        (None, "allow"),
    ]


def test_quality_rules_reject_junk_and_keep_prose(docs):
    plain = "She walked along the quiet river in the evening and told her brother about the old market town where they had once lived together with many friends before the long winter came and everything changed for both of them and for all the people whom they knew so well from school and from work there"
    junk = " ".join(f"{w}***%%%" for w in plain.split())
    frame = docs.sparkSession.createDataFrame([(1, plain), (2, junk), (3, "same words again " * 40), (4, None)], "doc_id int, text string")
    assert [r["doc_id"] for r in quality_rules.quality_filter(frame).collect()] == [1]


# Common words of one language for each script.
CLEAN_WORDS = [
    ("georgian", "ყველა ადამიანი იბადება თავისუფალი და თანასწორი თავისი ღირსებითა უფლებებით მათ მინიჭებული აქვთ გონება სინდისი ერთმანეთის მიმართ უნდა იქცეოდნენ ძმობის სულისკვეთებით"),
    ("armenian", "Բոլոր մարդիկ ծնվում են ազատ ու հավասար իրենց արժանապատվությամբ և իրավունքներով Նրանք ունեն բանականություն խիղճ միմյանց պետք է եղբայրաբար վերաբերվեն"),
    ("ethiopic", "የሰው ልጅ ሁሉ ሲወለድ ነጻና በክብርና በመብትም እኩልነት ያለው ነው የተፈጥሮ ማስተዋልና ሕሊና ስላለው አንዱ ሌላውን በወንድማማችነት መንፈስ መመልከት ይገባዋል"),
    ("khmer", "មនុស្ស ទាំងអស់ កើតមក មានសេរីភាព និង សមភាព ក្នុង សេចក្តីថ្លៃថ្នូរ សិទ្ធិ មានវិចារណញ្ញាណ សតិសម្បជញ្ញៈ ហើយ ត្រូវប្រព្រឹត្ត ចំពោះគ្នា ទៅវិញទៅមក ដោយ ស្មារតី ភាតរភាព"),
    ("burmese", "လူတိုင်းသည် တူညီ လွတ်လပ်သော ဂုဏ်သိက္ခာဖြင့် လည်းကောင်း တူညီလွတ်လပ်သော အခွင့်အရေးများဖြင့် မွေးဖွားလာသူများ ဖြစ်သည် ထိုသူတို့၌ ပိုင်းခြား ဝေဖန်တတ်သော ဉာဏ်နှင့် ကျင့်ဝတ် သိတတ်သော စိတ်တို့ ရှိကြ၍"),
    ("vietnamese", "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm quyền lợi con tạo hoá ban cho lý trí lương tâm cần phải đối xử với nhau trong tình anh em"),
    ("other", "ހުރިހާ އިންސާނުން ވެސް އުފަންވަނީ މިނިވަންކަމުގައި ހަމަހަމަ ޙައްޤުތަކަކާއެކު ކަރާމަތުގައި އެމީހުންނަށް ވިސްނުމާއި ހެޔޮބުއްދި ދެވިފައިވެއެވެ"),
    ("other", "ⴰⵔ ⴷ ⵜⵜⵍⴰⵍⴰⵏ ⵎⵉⴷⴷⵏ ⴳⴰⵏ ⵉⵍⴻⵍⵍⵉⵜⵏ ⵎⴳⴰⴷⴷⴰⵏ ⵖ ⵡⴰⴷⴷⵓⵔ ⵉⵣⵔⴼⴰⵏ ⵢⵉⵍⵉ ⴰⴽⵯ ⴷⴰⵔⵙⵏ ⵓⵏⵍⵍⵉ ⴼⵔⴰⴽ ⵉⵇⵇⴰⵏ ⵜⵏ"),
    ("other", "ᏂᎦᏓ ᎠᏂᏴᏫ ᏂᎨᎫᏓᎸᎾ ᎠᎴ ᎤᏂᏠᏱ ᎤᎾᏕᎿ ᏚᏳᎧᏛ ᎨᏒᎢ ᎨᏥᏁᎳ ᎤᎾᏓᏅᏖᏗ ᎠᎴ ᎤᏃᏟᏍᏗ"),
    ("other", "ᠬᠦᠮᠦᠨ ᠪᠦᠷ ᠲᠥᠷᠥᠵᠦ ᠮᠡᠨᠳᠡᠯᠡᠬᠦ ᠡᠷᠬᠡ ᠴᠢᠯᠥᠭᠡ ᠲᠡᠢ ᠠᠳᠠᠯᠢᠬᠠᠨ ᠨᠡᠷ᠎ᠡ ᠲᠥᠷᠥ"),
    ("other", "𞤋𞤲𞥆𞤢𞤥𞤢 𞤢𞥄𞤣𞤫𞥅𞤶𞤭 𞤬𞤮𞤬 𞤨𞤮𞤼𞤭 𞤲𞤣𞤭𞤥𞤯𞤭𞤣𞤭 𞤫 𞤶𞤭𞤦𞤭𞤲𞤢𞤲𞥆𞤣𞤫 𞤼𞤮 𞤦𞤢𞤲𞥆𞤺𞤫 𞤸𞤢𞤳𞥆𞤫𞥅𞤶𞤭"),
    ("other", "ꊿ ꂷꃅꄿꐨ ꐥ ꌅꅍꂷ ꀋꁨ ꂛꊨꅫ ꃀꃅ ꐥꌐ ꊿ ꊇꉪꍆꌋꆀ ꁨꉌ ꑌꐥ ꄷꀋꁨ"),
    ("other", "ߡߐ߱ ߓߍ߯ ߓߘߍ߬ ߢߊ߬ߣߊ߬ߡߊ ߟߋ߬ ߤߐ߬ߘߐ߬ߣߍ߲߫ ߞߊ߬ߟߊ߬ ߛߌ߰ߦߊ ߣߌ߫"),
    ("other", "ܟܠ ܒܪܢܫܐ ܒܪܝܠܗ ܚܐܪܐ ܘܒܪܒܪܐ ܓܘ ܐܝܩܪܐ ܘܙܕܩܐ ܦܝܫܝܠܗܘܢ ܝܗܒܐ ܗܘܢܐ ܘܬܐܪܬܐ"),
]


@pytest.mark.parametrize("script, words", CLEAN_WORDS)
def test_quality_rules_keep_clean_text_of_every_script(script, words):
    vocabulary = quality_rules._vocabulary(texts.tokenizer_file(quality_rules.VOCABULARY))
    text = " ".join(random.Random(1).choices(words.split(), k=120))
    found = dict(zip(quality_rules.MEASURES.names, quality_rules.measure(text.encode(), *vocabulary, quality_rules.BANDS)))
    assert (found["script"], found["kept"]) == (script, True)


def test_classifier_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held = [r for r in labels.collect() if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    model = quality_classifier.train(docs, labels.filter("crc32(cast(doc_id AS string)) % 5 <> 0"), "doc_id", "text", "quality")
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score_quality(docs, model).collect()}
    assert sum((scores[r["doc_id"]] >= 0.3) == (r["quality"] == 1) for r in held) >= 0.9 * len(held)


def test_empty_tables(empty):
    results = [
        simhash_dedup.near_duplicates(empty),
        simhash_dedup.drop_near_duplicates(empty),
        substring_dedup.remove_repeats(empty),
        fingerprints.fingerprint_report(empty),
        pii.pii_report(empty),
        pii.redact_pii(empty),
        mixing.mixed_sizes(empty),
        packing.pack_documents(empty),
        token_counts.section_tokens(empty),
        quality_rules.quality_filter(empty),
        quality_classifier.score_quality(empty, None),
    ]
    assert all(result.count() == 0 for result in results)
