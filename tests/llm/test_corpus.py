"""Every operator against a brute-force version, on small tables with odd rows in them: nulls,
empty and repeated texts, a repeated and a null id, one very long text."""

import os
import re
import tempfile
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm import decontaminate, language, licences, ngram_join, packing, quality, sharding, surrogates, token_counts
from ordermart.llm import vector_search
from tests.llm import brute

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "the river ran past seven old mills and a bridge of grey stone before it met the sea at noon"


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up rows for the tests.
    texts = [
        PROSE,
        PROSE,
        PROSE + " today",
        PROSE.upper() + " licensed under CC-BY 4.0, all rights reserved",
        "Released under the GNU General Public License, version 3. All rights reserved. all rights reserved",
        None,
        "",
        "!!! 123",
        "one two three",
        "One two  three",
        " ".join(f"w{k % 997}" for k in range(60_000)) + " " + PROSE,
        "été à la plage <|endoftext|> 東京 🙂",
    ]
    rows = [(k, text, "en", "src0", len(text or "")) for k, text in enumerate(texts)]
    rows += [rows[0], (None, PROSE, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).persist()


def collected(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())


def test_contamination_equals_a_plain_search(spark, odd):
    items = [(1, PROSE), (2, "one two three"), (3, None), (4, "..."), (None, "old mills"), (1, PROSE)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(odd, benchmark)
    want = Counter()
    for row in odd.collect():
        n, hit, names = brute.covered(row.text, [("" if name is None else name, text) for name, text in items])
        want[row.doc_id, n, hit, tuple(names), hit > 0 and 20 * hit >= n] += 1
    rows = found.select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert Counter((r[0], r[1], r[2], tuple(r[3]), r[4]) for r in rows) == want
    kept = decontaminate.drop_contaminated(odd, benchmark)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in want if not r[4]}


def test_words_in_reverse_order_are_no_match(spark):
    for item, text in (("old mills", "mills old"), ("mills old", "old mills")):
        found = decontaminate.contamination(
            spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
        ).first()
        assert (found.n_hit, found.items, found.contaminated) == (0, [], False)


def test_a_changed_place_is_a_near_match_only(spark):
    words = PROSE.split()
    moved = " ".join([*words[:5], "very", *words[5:]])
    found = decontaminate.contamination(
        spark.createDataFrame([(1, moved)], "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(words[:13]))], "item_id long, text string"),
    ).first()
    assert (found.items, found.near_items) == ([], ["1"])


def test_licence_places_equal_a_plain_search(odd):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for row, text in [(r, None) for r in licences.scan_licences(odd).collect()]:
        text = next(r.text for r in odd.collect() if r.doc_id == row.doc_id)
        places = brute.phrase_places(text, phrases)
        assert row.n_base == len(places)
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""}


def test_similar_texts_equal_all_pairs(spark, odd):
    generator = np.random.default_rng(5)
    texts = {}
    for k in range(150):
        if k % 3 and texts:
            words = texts[int(generator.integers(len(texts)))].split()
            for _ in range(int(generator.integers(0, 4))):
                words[int(generator.integers(len(words)))] = f"x{generator.integers(50)}"
            texts[k] = " ".join(words)
        else:
            texts[k] = " ".join(f"t{n}" for n in generator.integers(0, 400, int(generator.integers(3, 120))))
    found = ngram_join.similar_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == brute.groups(texts)
    groups = {r.doc_id: r.component_id for r in ngram_join.similar_texts(odd).collect() if r.doc_id is not None}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[8] == groups[9] == 8 and groups[5] == 5 and groups[6] == 6
    kept = sorted(r.doc_id for r in ngram_join.drop_similar(odd).collect())
    assert kept[0] == 0 and 1 not in kept and 2 not in kept and {5, 6, 7} <= set(kept) and len(kept) == len(set(kept))


def test_a_notice_is_found_without_its_rarest_words(spark):
    text = "x is hereby granted free of charge to any y z a copy of this software and associated documentation files"
    rows = licences.scan_licences(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")).collect()
    assert [(r.labels, r.score) for r in rows] == [("mit", 17 / 20)] * 2


def test_unrelated_texts_under_one_id_keep_a_document_each(spark):
    other = " ".join(f"w{k}" for k in range(60))
    lone = " ".join(f"v{k}" for k in range(60))
    rows = [(1, PROSE), (1, other), (2, other + " more"), (3, PROSE + " today"), (1, PROSE + " again"), (None, lone), (None, lone + " more")]
    for texts in (rows, rows[::-1]):
        kept = ngram_join.drop_similar(spark.createDataFrame(texts, "doc_id long, text string")).collect()
        assert sorted((r.doc_id or 0, r.text.split()[0]) for r in kept) == [(0, "v0"), (1, "the"), (1, "w0")]


def test_packed_ids_are_the_tokenizers_own(spark, odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(odd).collect()
    pieces, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 2048 and (r.piece == 0 or r.length == 2048)
        pieces.setdefault(r.doc_id, {})[r.start] = ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for row in odd.collect():
        whole = [i for _, ids in sorted(pieces[row.doc_id].items()) for i in ids]
        assert whole == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_plans_are_nearly_full():
    lengths = np.exp(np.random.default_rng(1).normal(6.3, 1, 20_000)).astype(int) % 2048 + 1
    plan = packing.plan_packing(Counter(lengths.tolist()))
    placed, filled = Counter(), Counter()
    for length, _, count, sequence, _ in plan.runs:
        placed[length] += count
        filled.update({sequence + k: length for k in range(count)})
    assert placed == Counter(lengths.tolist()) and max(filled.values()) <= 2048
    assert len(filled) == plan.sequences <= 1.005 * lengths.sum() / 2048 + 1


def test_vector_search_is_exact(spark):
    generator = np.random.default_rng(2)
    x = generator.normal(size=(900, 8)).round(1)
    x[100:400] = x[100]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(1000, None), (1020, [1.0] * 7 + [float("nan")]), (1040, [1.0, None] * 4), (1060, [1.0, 2.0]), (None, [1.0] * 8)]
    found = vector_search.top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 20 = 0")
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    codes = np.floor(x * 64).astype(int)
    for q in range(0, 900, 20):
        best = sorted((-int(s), k) for k, s in enumerate(codes @ codes[q]) if k != q)[:20]
        assert got.pop(q) == [(-s, k) for s, k in best]
    assert not got


def test_shards_hold_equal_bytes_and_whole_groups(spark, odd):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"))
    docs = docs.withColumn("text", F.concat("text", (F.col("doc_id") % 2000).cast("string")))
    rows = sharding.shard_documents(docs).join(docs, "doc_id").collect()
    shards = {}
    for r in rows:
        assert r.size == len(r.text.encode()) + 8 and r.text_crc32 == crc32(r.text.encode())
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in shard) for shard in shards.values()]
    assert sorted(shards) == list(range(24)) and max(sizes) < 1.03 * min(sizes)
    assert all(sorted(r.slot for r in shard) == list(range(len(shard))) for shard in shards.values())
    assert len({(r.text, r.shard) for r in rows}) == len({r.text for r in rows})
    assert sharding.shard_documents(odd).count() == odd.count()
    assert sharding.shard_documents(odd.limit(0)).count() == 0


def test_only_texts_larger_than_a_shard_are_spread(spark):
    # Of 6000 rows one text has 1500, one 200 (less than a shard), and the others two each.
    text = F.when(F.col("id") < 1500, "huge").when(F.col("id") < 1700, "many").otherwise(F.format_string("%04d", (F.col("id") / 2).cast("int")))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    rows = sharding.shard_documents(docs).join(docs, "doc_id").collect()
    places, shards = {}, {}
    for r in rows:
        places.setdefault(r.text, set()).add(r.shard)
        shards.setdefault(r.shard, []).append(r.slot)
    assert len(places.pop("huge")) > 1 and all(len(found) == 1 for found in places.values())
    assert len(shards) == 24 and all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 4


def test_surrogates_keep_form_and_identity(spark):
    # Made-up people, addresses and keys.
    rows = [
        (1, "Mail ann.19@mail5.example.com or call +1 (743) 555-3824; card 4111111111111111, host 10.20.30.40."),
        (2, 'ann.19@mail5.example.com has password=e3b3ed3cc8548923d6 and token = "24be64439e3e49cf46b2"'),
        (3, "Mrs Anna Smith met Mr. John Smith. Smith smiled. Господин Иван Петров"),
        (4, "order 4111111111111112 of 12:30, version 3.4.5, a=b"),
        (5, None),
        (6, ""),
    ]
    rows += [(10 + k, f"{chr(97 + k % 26)}@b.co (212) 555-{k:04d}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    new = {r.doc_id: r.text for r in surrogates.replace_entities(docs, "key").collect()}
    assert {k: new[k] for k in (4, 5, 6)} == {k: text for k, text in rows if k in (4, 5, 6)}
    form = r"Mail (\w+\.\d\d@\S+\.example) or call \+1 \(\d{3}\) \d{3}-\d{4}; card (4\d{15}), host (?:\d{1,3}\.){3}\d{1,3}\."
    mail = re.fullmatch(form, new[1])
    assert mail and new[2].startswith(mail[1]) and "e3b3ed" not in new[2] and "24be" not in new[2]
    digits = [int(d) for d in reversed(mail[2])]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    people = re.fullmatch(r"Mrs (\w+) (\w+) met Mr\. (\w+) (\w+)\. (\w+) smiled\. Господин ([А-я]+) ([А-я]+)", new[3])
    assert people[2] == people[4] == people[5] != "Smith"
    assert people[1] in surrogates.GIVEN["latin", "f"] and people[3] in surrogates.GIVEN["latin", "m"]
    many = [new[10 + k].split(" ", 1) for k in range(300)]
    assert len({a for a, _ in many}) == 26 and len({b for _, b in many}) == 300


def test_people_stay_apart(spark):
    # Made-up people: 60 given names with one surname, and names that are stand-ins themselves.
    names = [f"{a}{b}{c}o" for a in "BDFGK" for b in "aeiu" for c in "lnr"] + surrogates.GIVEN["latin", "m"].split()
    rows = [(k, f"Mr. {name} Smith, {name}.") for k, name in enumerate(names)]
    rows.append((99, ", ".join(f"Mr. {name} Smith" for name in names)))
    new = {r.doc_id: r.text for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    people = re.findall(r"Mr\. (\w+) (\w+)", new.pop(99))
    assert len({given for given, _ in people}) == len(names) and len({family for _, family in people}) == 1
    assert not {given for given, _ in people} & set(names)
    assert [new[k] for k in range(len(names))] == [f"Mr. {given} {family}, {given}." for given, family in people]


def test_one_entity_has_one_surrogate_in_every_spelling(spark):
    # People, numbers and the clashing column names are made up for the test.
    phones = ["+1 (212) 555-0143", "(212) 555-0143", "212-555-0143", "+12125550143"]
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"]
    text = f"{'; '.join([*phones, *cards])}; Dear Mr. Smith, SMITH and Mr. SMITH"
    docs = spark.createDataFrame([(text, "a", "b", "c")], "text string, names string, units string, _found string")
    row = surrogates.replace_entities(docs, "key").first()
    assert (row.names, row.units, row._found) == ("a", "b", "c")
    *numbers, people = row.text.split("; ")
    for old, new in zip([*phones, *cards], numbers):
        assert re.sub(r"\d", "0", old) == re.sub(r"\d", "0", new) and old != new
    assert len({re.sub(r"\D", "", number)[-10:] for number in numbers[:4]}) == 1
    assert len({re.sub(r"\D", "", number) for number in numbers[4:]}) == 1
    name = re.match(r"Dear Mr\. (\w+), ", people)[1]
    assert people == f"Dear Mr. {name}, {name.upper()} and Mr. {name.upper()}" and name != "Smith"


def test_names_without_titles_and_sentences_behind_names(spark):
    # Made-up people.
    texts = [
        "Dear Mr. Smith Thank you. We Thank you",
        "Maria Gonzalez wrote to John F. Smith. Gonzalez: Maria, SMITH? Johnson Street, Mary had",
        "Ольга Петрова и Mrs. Smith",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in surrogates.replace_entities(docs, "key").collect()}
    smith = re.fullmatch(r"Dear Mr\. (\w+) Thank you\. We Thank you", new[0])[1]
    form = r"(\w+) (\w+) wrote to (\w+) F\. (\w+)\. (\w+): (\w+), (\w+)\? Johnson Street, Mary had"
    maria, gonzalez, john, *others = re.fullmatch(form, new[1]).groups()
    assert others == [smith, gonzalez, maria, smith.upper()] and not {maria, gonzalez, john, smith} & {"Maria", "Gonzalez", "John", "Smith"}
    assert maria in surrogates.GIVEN["latin", "f"] and john in surrogates.GIVEN["latin", "m"]
    assert re.fullmatch(rf"[А-я]+ [А-я]+ и Mrs\. {smith}", new[2]) and "Петрова" not in new[2]


def test_crowded_forms_are_permuted(spark):
    # Made-up numbers: 6000 of the 10,000 of one form, and a masked password, which has no other form.
    rows = [(k, f"+49 {k // 100:02d} {k % 100:02d}") for k in range(6000)] + [(9999, "password=________")]
    new = {r.doc_id: r.text for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert new.pop(9999) == "password=________"
    assert len(set(new.values())) == 6000 and all(re.fullmatch(r"\+49 \d\d \d\d", text) for text in new.values())
    assert sum(new[k] == text for k, text in rows[:-1]) < 20
    units = [f"ip:10.0.{k // 256}.{k % 256}" for k in range(2000)] + [f"secret:aB-{k:04d}" for k in range(2000)] + ["card:4111 1111 1111 1111"]
    made = spark.createDataFrame([(u,) for u in units], "unit string")
    made = [r[0] for r in made.select(surrogates.surrogate(F.col("unit"), F.lit(-1), "key")).collect()]
    assert len(set(made)) == len(units)
    assert all(max(map(int, ip.split("."))) < 256 for ip in made[:2000])
    assert all(re.fullmatch(r"[a-z][A-Z]-\d{4}", text) for text in made[2000:4000])
    digits = [int(d) for d in reversed(made[-1].replace(" ", ""))]
    assert len(digits) == 16 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_token_totals_follow_signed_changes(spark, odd):
    store = tempfile.mkdtemp(dir="/tmp") + "/store"
    columns = "change string, doc_id long, text string, source string, lang string"
    assert token_counts.token_totals(spark, store).count() == 0
    assert token_counts.commit_batch(store, "a", odd.withColumn("change", F.lit("insert")))
    changes = spark.createDataFrame([("delete", 0, None, None, None), ("revise", 10, "one two", "src1", "de"), ("delete", 77, None, None, None)], columns)
    assert token_counts.commit_batch(store, "b", changes)
    before = collected(token_counts.token_totals(spark, store), "source", "lang", "documents", "tokens")
    assert not token_counts.commit_batch(store, "b", changes)
    left = [r for r in odd.collect() if r.doc_id not in (0, 10)]
    want = {}
    for source, lang, text in [*((r.source, r.lang, r.text) for r in left), ("src1", "de", "one two")]:
        n, tokens = want.get((source, lang), (0, 0))
        want[source, lang] = n + 1, tokens + len(token_counts.token_ids(text))
    assert before == Counter((*k, *v) for k, v in want.items())
    assert collected(token_counts.token_totals(spark, store), "source", "lang", "documents", "tokens") == before


def test_languages_of_held_out_texts(spark, data_root, odd):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    learned = language.train(docs.where(~held))
    found = language.identify(docs.where(held), learned)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd, learned).collect()}
    assert got[5] == got[6] == got[7] == ("und", 0.0) and got[10][0] == "en"
    assert language.identify(odd, language.train(odd.limit(0))).where("lang_pred <> 'und'").isEmpty()


def test_a_rare_language_leaves_the_others_what_they_learned(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    # Made-up labels: one letter, one short text, and five texts of a language of its own.
    rare = [(-1, "a", "xa"), (-2, "tres breves palabras", "xb")]
    rare += [(-3 - k, " ".join(f"{a}q{b}x{c}w" for a in "zkj" for b in "uoi" for c in "aeiou"[k:]), "xc") for k in range(5)]
    learned = language.train(docs.where(~held).unionByName(spark.createDataFrame(rare, docs.schema)))
    found = language.identify(docs.where(held), learned)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    own = spark.createDataFrame([(1, "zquxaw kqoxew jqixiw zqoxow kquxuw", None)], docs.schema)
    assert language.identify(own, learned).first().lang_pred == "xc"


def test_quality_of_documents_not_learned_from(spark, data_root, odd):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).dropDuplicates(["text"])
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train(docs, labels.where(~held))
    truth = labels.where(held).select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    found = quality.score(docs, model).join(truth, "doc_id")
    assert found.agg(F.avg((F.col("accepted") == F.col("good")).cast("int"))).first()[0] > 0.95
    assert quality.score(odd, model).count() == odd.count()
    assert quality.score(odd, quality.train(odd, labels.limit(0))).where("NOT accepted").isEmpty()
