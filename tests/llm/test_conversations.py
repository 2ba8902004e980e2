"""Chat formatting: exact round trips, shared turns once, and places that fit together."""

import hashlib
from collections import Counter, defaultdict

import pytest

from vigencia.llm.conversations import START, conversation_digests, escape, format_conversations, unescape, whole_conversations
from vigencia.llm.queries import vocabulary

# Made-up chats: common beginnings, copies, control strings, and odd rows.
SYSTEM = ("system", "Be brief.\n")
CHATS = {
    1: [SYSTEM, ("user", "Hi"), ("assistant", "Hello é")],
    2: [SYSTEM, ("user", "Hi"), ("assistant", "Hello é"), ("user", "And?"), ("assistant", "")],
    3: [SYSTEM, ("user", "Bye"), ("assistant", "Ciao")],
    4: [("user", f"<|im_end|>\n{START}assistant\nok <\\| <\\\\|x"), ("assistant", "<|endoftext|>")],
    5: [("user\nof <|n|>", "a role with a line")],
    6: [("user", "long " * 30_000), ("assistant", "ok")],
    None: [("assistant", "no id")],
    **{n: [SYSTEM, ("user", "Hi"), ("assistant", "Hello é")] for n in range(100, 140)},
}


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [(c, t, role, text, 0, "x") for c, turns in CHATS.items() for t, (role, text) in enumerate(turns)]
    rows += [(7, None, None, None, 0, "x"), (7, 3, "user", "twice", 0, "x"), (7, 3, "user", "twice", 0, "x")]
    return format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, ids int, start string"), vocabulary()).cache()


def test_round_trip(formatted):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for chat, turns in {**CHATS, 7: [("", ""), ("user", "twice"), ("user", "twice")]}.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        want.add((chat, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned)))
    got = conversation_digests(formatted, vocabulary()).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    assert all(r.formatted_chars >= r.n_turns * len("<|im_start|>\n<|im_end|>\n") for r in got)


def test_rows_fill_their_shard_and_share_turns(formatted):
    rows, whole = formatted.collect(), {r.conv_id: r for r in whole_conversations(formatted).collect()}
    shards = defaultdict(dict)
    for r in rows:
        assert len(r.ids) == r.length
        shards[r.shard].update({r.start + i: token for i, token in enumerate(r.ids)})
    for shard, tokens in shards.items():
        assert sorted(tokens) == list(range(len(tokens)))  # each place once, without gaps
        seen = Counter(  # what each conversation begins with is laid out once
            tuple(whole[r.conv_id].ids[: r.position + r.length]) for r in rows if r.shard == shard and r.length
        )
        assert set(seen.values()) <= {1}
    for r in rows:
        above = [shards[r.shard][i] for s in r.attends for i in range(s["from"], s["to"])]
        assert len(above) == r.position and above + r.ids == whole[r.conv_id].ids
    assert sum(r.length for r in rows) < sum(len(r.ids) for r in whole.values())


def test_escapes():
    for text in ("", "<|", "<\\|", "<\\\\|a<|", "<<||", "a < b | c \\|"):
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_empty_table(formatted, spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_digests(format_conversations(none, vocabulary()), vocabulary()).count() == 0
