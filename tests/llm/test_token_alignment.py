"""Aligned tokens against a byte-by-byte comparison.  All texts are made up."""

import os
from collections import Counter, defaultdict
from random import Random

import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermart.llm import token_alignment
from ordermart.llm.tokens import encoder

TEXTS = [
    None,
    "",
    " ",
    "The mill, the bridge and the sea.",
    "The mill, the bridge and the sea.",
    "Spaces  in   the\n\n middle\tand <|endoftext|> at the end  ",
    "été à la plage 東京 🙂 <s>",
    "unspellable ▁ mark",
    "a" * 300 + " " + "0123456789" * 20,
]


def plain(text):
    """Token pairs that share a byte, and the groups, from each byte's token."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = model.encode(text) if text else []
    bytes_a = [encoder().decode_single_token_bytes(k) for k in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in ((k, model.id_to_piece(k)) for k in b)]
    if not text or b"".join(bytes_b) != f" {text}".encode():
        return [], [], [], []
    owner_a = [k for k, token in enumerate(bytes_a) for _ in token]
    owner_b = [k for k, token in enumerate(bytes_b) for _ in token]
    links = sorted(set(zip(owner_a, owner_b)))
    groups, low = [], (0, 0)
    for k, (x, y) in enumerate(zip(owner_a, owner_b)):
        if k + 1 == len(owner_a) or (owner_a[k + 1] > x and owner_b[k + 1] > y):
            groups.append((a[low[0] : x + 1], b[low[1] : y + 1]))
            low = x + 1, y + 1
    return a, b, groups, [(a[x], b[y]) for x, y in links]


def test_alignment_equals_a_comparison_of_bytes(spark):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    found = {row.doc_id: row for row in token_alignment.weigh_links(token_alignment.align_tokens(docs)).collect()}
    own = {k: plain(text) for k, text in enumerate(TEXTS)}
    counts = Counter(link for *_, links in own.values() for link in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for k, (a, b, groups, links) in own.items():
        row = found[k]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
        assert row.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
    assert own[7][0] == [] and own[6][0]
    assert token_alignment.align_tokens(docs.limit(0)).collect() == []


@given(st.sets(st.integers(1, 80)), st.sets(st.integers(1, 80)))
def test_runs_are_all_pairs_that_overlap(a, b):
    a, b = sorted(a | {81}), sorted(b | {81})
    pairs = [(i + k, j + k) for i, j, n in zip(*token_alignment.match_ends(a, b)) for k in range(n)]
    spans = [[*zip([0, *ends], ends)] for ends in (a, b)]
    assert pairs == [(i, j) for i, (x, y) in enumerate(spans[0]) for j, (u, v) in enumerate(spans[1]) if max(x, u) < min(y, v)]


def test_long_texts_are_cut_without_effect():
    random = Random(1)
    text = " ".join(random.choice(["mill", "", "bridges", "\n", "sea.", "Ünder"]) for _ in range(800))
    model, _ = token_alignment._pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert token_alignment.piece_ids(text, model, stretch=37) == model.encode(text)
