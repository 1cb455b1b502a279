"""Test token encoding, counting, storage and packing against the tokenizer and naive references."""

from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallyhouse.llm import packing
from tallyhouse.llm.arrow_shards import Shard, read_documents, write_shards
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.tokenizer import ID_TYPE, Encoder, vocabulary_file
from tests.llm.corpora import TextGenerator, collect_by_id, documents, edge_case_texts

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [*" \n" * 4, *"\t\r.,!'<aZ7é²×İßΣǅя你😀\u0301\u00a0\u2003\u3000\x1c\x85"]
FRAGMENTS += ["'s", "the", "<|endoftext|>"]


@cache
def both(name: str) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(vocabulary_file(name)), Encoder(vocabulary_file(name))


def reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*both(name)[0].encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = TextGenerator(0).random
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 40)) for n in range(20_000)]
    actual = [ids.tolist() for _, ids in both(name)[1].encode_all(enumerate(texts), 1)]
    assert actual == [reference_token_ids(name, text, 1) for text in texts]


def test_encodes_full_text_when_vocabulary_merges_across_spaces(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "v.json")
    )
    assert Encoder(str(tmp_path / "v.json")).encode("a a", 9).tolist() == [2, 0, 9]


def test_literal_mode_encodes_special_tokens_as_plain_text():
    assert 50256 not in Encoder(vocabulary_file(BYTES), literal=True).encode(
        "a <|endoftext|>", 0
    )


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u4", 4), ("<u2", 1000)]
)
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, id_type, block_tokens
):
    files = {
        "plain.bin": [5, 6, 7, 1, 1, *[256] * 21, 1, 257, 1],
        "open end.bin": [1, 8, 8, 8, 8, 8],
        "endless.bin": [9] * 9,
        "empty.bin": [],
    }
    for name, ids in files.items():
        np.array(ids, id_type).tofile(tmp_path / name)
    results = count_tokens(spark, str(tmp_path), 1, id_type, block_tokens).collect()
    assert sorted((row.file.rpartition("/")[2], *row[1:]) for row in results) == [
        ("endless.bin", 0, 0, 9, False),
        ("open end.bin", 0, 0, 1, True),
        ("open end.bin", 1, 1, 5, False),
        ("plain.bin", 0, 0, 4, True),
        ("plain.bin", 1, 4, 1, True),
        ("plain.bin", 2, 5, 22, True),
        ("plain.bin", 3, 27, 2, True),
    ]


def test_count_tokens_handles_empty_directory_and_rejects_truncated_file(
    spark, tmp_path
):
    assert count_tokens(spark, str(tmp_path), 0).collect() == []
    (tmp_path / "torn.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(Exception, match="whole ids"):
        count_tokens(spark, str(tmp_path), 0)


def test_shards_round_trip_documents_and_sequences(spark, tmp_path):
    generator = TextGenerator(8)
    texts = {3 * n: generator.line(n) + "!" for n in range(60)} | edge_case_texts()
    expected = {
        doc_id: reference_token_ids(BYTES, texts[doc_id], 0) for doc_id in sorted(texts)
    }
    output_dir = str(tmp_path)
    vocabulary_path = vocabulary_file(BYTES)
    manifest_df = write_shards(
        documents(spark, texts), output_dir, vocabulary_path, 0, 8, shard_tokens=2500
    )
    # Simulate a partially written file left by a lost executor.
    (tmp_path / "shards" / "stray.arrows").write_bytes(b"torn")

    results = collect_by_id(read_documents(spark, output_dir))
    assert {doc_id: unpack_ids(row.ids) for doc_id, row in results.items()} == expected
    offsets = accumulate(map(len, expected.values()), initial=0)
    assert {doc_id: row.start for doc_id, row in results.items()} == dict(
        zip(expected, offsets)
    )

    token_ids, n_sequences = [], 0
    for entry in manifest_df.orderBy("first_doc_id").collect():
        allocated_bytes, shard = pa.total_allocated_bytes(), Shard(
            f"{output_dir}/shards/{entry.file}"
        )
        rows = [shard[index] for index in range(len(shard))]
        assert pa.total_allocated_bytes() <= allocated_bytes
        assert (entry.first_token, entry.first_sequence) == (
            len(token_ids),
            n_sequences,
        )
        assert {(len(ids), len(mask), ids.dtype.name) for ids, mask in rows} == {
            (8, 8, "uint16")
        }
        token_ids += [
            int(token_id) for ids, mask in rows for token_id in ids[mask.to_pylist()]
        ]
        n_sequences += len(rows)
    assert (
        token_ids == [token_id for ids in expected.values() for token_id in ids]
        and manifest_df.count() > 2
    )


def test_empty_input_writes_empty_store_and_rejects_overwrite(spark, tmp_path):
    args = (documents(spark, {}), str(tmp_path), vocabulary_file(BYTES), 0)
    assert (
        write_shards(*args).isEmpty() and read_documents(spark, str(tmp_path)).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_shards(*args)


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 12)))
def test_histogram_plan_matches_naive_best_fit_decreasing(histogram):
    loads, ranks = Counter(), Counter()
    for run in packing.plan_best_fit(histogram, 20):
        assert run.first_rank == ranks[run.length]
        ranks[run.length] += run.n_sequences * run.each
        for sequence in range(run.first_sequence, run.first_sequence + run.n_sequences):
            assert run.offset == loads[sequence]
            loads[sequence] += run.each * run.length
    assert sorted(loads.values()) == best_fit_loads(
        list(Counter(histogram).elements()), 20
    )


def test_packing_plan_size_is_bounded_for_large_counts():
    assert (
        len(packing.plan_best_fit({n: 10**12 // n for n in range(1, 513)}, 512)) < 3000
    )


def test_packed_sequences_contain_all_tokens_without_gaps(spark):
    generator = TextGenerator(9)
    texts = {n: generator.line(n % 40) for n in range(200)} | edge_case_texts()
    texts |= {300: "a " * 63, 301: "a " * 64}
    packed_df = packing.pack_documents(
        documents(spark, texts), vocabulary_file(WORDS), 1, 64
    )
    pieces = packed_df.collect()
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.piece):
        assert row.start == 64 * row.piece == len(by_document[row.doc_id])
        by_document[row.doc_id] += unpack_ids(row.ids)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == len(by_sequence[row.sequence_id])
        by_sequence[row.sequence_id] += unpack_ids(row.ids)
    assert by_document == {
        doc_id: reference_token_ids(WORDS, text, 1) for doc_id, text in texts.items()
    }
    assert sorted(map(len, by_sequence.values())) == best_fit_loads(
        [r.length for r in pieces], 64
    )
    assembled = packing.assemble_sequences(packed_df).collect()
    assert {row.sequence_id: unpack_ids(row.ids) for row in assembled} == by_sequence


def test_packing_empty_input(spark):
    assert (
        packing.pack_documents(
            documents(spark, {}), vocabulary_file(WORDS), 1
        ).collect()
        == []
    )
