"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from tallyhouse.llm import line_dedup
from tallyhouse.llm.line_dedup import (
    SimilarityConfig,
    find_repeated_lines,
    remove_similar_lines,
)
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    documents,
    edge_case_texts,
    reference_components,
)
from tests.support import final_plan, settings


def shingles(line: str) -> set[str]:
    size = SimilarityConfig().shingle_chars
    return {line[start : start + size] for start in range(max(len(line) - size + 1, 1))}


def similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def reference_line_dedup(texts: dict) -> dict:
    lines = {doc_id: (texts[doc_id] or "").split("\n") for doc_id in sorted(texts)}
    sets = {
        x: shingles(x)
        for doc_lines in lines.values()
        for x in doc_lines
        if x.strip(" \t\r\x0b\x0c")
    }
    edges = [
        (a, b) for a, b in combinations(sets, 2) if similarity(sets[a], sets[b]) >= 0.8
    ]
    roots = reference_components(sets, edges)
    seen = set()
    retained_lines = {}
    for doc_id, doc_lines in lines.items():
        retained_lines[doc_id] = []
        for line in doc_lines:
            if line not in roots or roots[line] not in seen:
                retained_lines[doc_id].append(line)
                seen.add(roots.get(line))
    return {
        i: ("\n".join(retained_lines[i]), len(lines[i]) - len(retained_lines[i]))
        for i in lines
    }


def test_keeps_the_first_line_of_each_component(spark):
    generator = TextGenerator(3)
    banner = generator.line(50)
    template = generator.line(40)
    edit_chain = [generator.line(70)]
    for _ in range(8):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    injected = (
        [banner] * 10 + [generator.edited(banner, 1) for _ in range(25)] + edit_chain
    )
    injected += [f"{template} {generator.line(9)}" for _ in range(60)]
    injected += [
        injected[-1] + "!",
        "la " * 300,
        "la " * 200,
        "Yes.",
        "Yes.",
        "yes.",
        "",
        "  ",
    ]
    generator.random.shuffle(injected)
    texts = {
        n: f"{generator.line(12)}\n{line}\n\n{generator.line(5)}"
        for n, line in enumerate(injected)
    }
    texts |= edge_case_texts() | {500: "again and again\nagain and again\n"}

    deduped_df = remove_similar_lines(documents(spark, texts))
    actual = {
        i: (row.text, row.n_removed) for i, row in collect_by_id(deduped_df).items()
    }
    assert actual == reference_line_dedup(texts)
    assert actual[500] == ("again and again\n", 1)
    assert not any(
        keyword in final_plan(deduped_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_high_recall_near_threshold_without_false_positives(spark):
    generator = TextGenerator(4)
    originals = [generator.line(20 + n % 100) for n in range(900)]
    pairs = [
        (line, generator.edited(line, max(line.count(" ") // 26, 1)))
        for line in originals
    ]
    scores = [similarity(*map(shingles, pair)) for pair in pairs]
    texts = {doc_id: "\n".join(pair) for doc_id, pair in enumerate(pairs)}
    flagged_ids = collect_by_id(find_repeated_lines(documents(spark, texts))).keys()
    borderline_ids = {
        doc_id for doc_id, score in enumerate(scores) if 0.8 <= score < 0.85
    }
    assert len(borderline_ids) > 200 and min(scores) < 0.8
    assert len(borderline_ids & flagged_ids) >= 0.97 * len(borderline_ids)
    assert all(scores[doc_id] >= 0.8 for doc_id in flagged_ids)


def test_recall_among_lines_of_unequal_length(spark):
    generator = TextGenerator(8)
    originals = [generator.line(35 + n % 30) for n in range(600)]
    pairs = [(line, " ".join([line] * (2 + n % 3))) for n, line in enumerate(originals)]
    assert min(similarity(*map(shingles, pair)) for pair in pairs) >= 0.9
    texts = {doc_id: "\n".join(pair) for doc_id, pair in enumerate(pairs)}
    assert find_repeated_lines(documents(spark, texts)).count() == len(pairs)


def test_equal_shingle_sets_match_in_every_bin_regardless_of_length(spark):
    generator = TextGenerator(9)
    phrases = [generator.line(5 + n % 150) for n in range(600)]
    texts = {
        n: f"{phrase * 2}\n{phrase * (3 + n % 4)}" for n, phrase in enumerate(phrases)
    }
    single_band_config = SimilarityConfig(bands=1, rows=32)
    assert find_repeated_lines(
        documents(spark, texts), single_band_config
    ).count() == len(texts)


def test_single_pass_minhash_signature_is_independent_of_repeat_count(spark):
    phrase = TextGenerator(10).line(6)
    lines_df = spark.createDataFrame(
        [(n, phrase * n) for n in (2, 9, 400)], ["line_id", "line"]
    )
    signatures = line_dedup._minhash_signatures(lines_df, SimilarityConfig()).collect()
    assert len(signatures) == 3
    assert len({tuple(row.buckets) for row in signatures}) == 1


def test_minhash_codegen_stays_within_jit_method_size_limit(spark, capsys):
    lines_df = spark.createDataFrame(
        [(1, TextGenerator(11).line(6))], ["line_id", "line"]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        line_dedup._minhash_signatures(lines_df, SimilarityConfig()).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    assert max(map(int, method_sizes)) <= 8000


def test_parity_sketches_give_tight_lower_bound_on_symmetric_difference(spark):
    rng = random.Random(12)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(200)]
    sets = [(100, rng.sample(hashes, count)) for count in range(0, 200, 10)]
    deviations_df = spark.createDataFrame(
        sets, "size long, deviations array<long>"
    ).coalesce(1)
    sketches_df = deviations_df.select("deviations", line_dedup._parity_sketch())
    pairs_df = sketches_df.toDF("one", "a").crossJoin(sketches_df.toDF("other", "b"))
    bound_col = line_dedup._difference_lower_bound(F.col("a"), F.col("b"))
    for left, right, lower_bound in pairs_df.select(
        "one", "other", bound_col
    ).collect():
        difference_size = len(set(left) ^ set(right))
        assert difference_size / 2 <= lower_bound <= difference_size


def test_empty_input(spark):
    assert remove_similar_lines(documents(spark, {})).collect() == []
