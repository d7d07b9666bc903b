import random
import time
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from quotemarket.llm import frames, key_exchange, line_sketches, tiles
from quotemarket.llm.edit_distance import (
    within_edit_distance_batch,
    filter_candidate_pairs,
    within_edit_distance,
)
from quotemarket.llm.key_exchange import KeyBatch, ShuffleNetwork
from quotemarket.llm.line_sketches import Sketches, sketch
from quotemarket.llm.lines import dedupe_lines, drop_repeated_lines
from quotemarket.llm.rare_segments import rare_segment_memberships
from quotemarket.llm.segment_index import SegmentIndex, EditTolerance
from quotemarket.llm.shared_segments import shared_segments
from tests.llm.support import (
    assert_extra_columns_preserved,
    apply_random_edits,
    generate_random_words,
    table,
)
from tests.support import list_checkpoint_folders, large_input_paths, records


def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def get_segment_and_probe_keys(
    index: SegmentIndex, line: str
) -> tuple[list[int], list[int]]:
    """Return the active keys and all keys of a line, hashed in a batch with a second line."""
    keys = [
        key
        for band in index.keys([line[::-1], line])
        for key in zip(*map(np.ndarray.tolist, band), strict=True)
    ]
    return [key for key, member, active in keys if member and active], [
        key for key, member, _ in keys if member
    ]


@pytest.mark.parametrize("alphabet", ["ab", "abcdé😀"])
def test_banded_edit_distance_matches_full_matrix(alphabet):
    rng = random.Random(1)
    for _ in range(1500):
        first = "".join(rng.choices(alphabet, k=rng.randrange(16)))
        second = "".join(apply_random_edits(rng, first, rng.randrange(7), alphabet))
        distance = levenshtein(first, second)
        assert [within_edit_distance(first, second, limit) for limit in range(6)] == [
            distance <= limit for limit in range(6)
        ]


@pytest.mark.parametrize("alphabet", ["a \0", "abcdé😀"])
def test_batch_edit_distance_matches_full_matrix(alphabet):
    rng, pairs = random.Random(9), []
    for _ in range(150):
        first = "".join(rng.choices(alphabet, k=rng.randrange(130)))
        prefix, suffix = ("x" * rng.choice([0, 0, 31, 63]) for _ in range(2))
        pairs.append(
            (
                prefix + first,
                "".join(
                    apply_random_edits(rng, first, rng.choice([0, 3, 90]), alphabet)
                )
                + suffix,
            )
        )
    distances = np.array([levenshtein(*pair) for pair in pairs])
    assert (
        within_edit_distance_batch(pairs, distances).all()
        and not within_edit_distance_batch(pairs, distances - 1).any()
    )


def test_batch_edit_distance_matches_full_matrix_when_pairs_finish_early_or_late():
    rng = random.Random(12)
    bases = [
        "".join(rng.choices("abé", k=length))
        for length in [*range(20, 100), 300, 310, 320]
    ]
    pairs = [
        (base, "".join(apply_random_edits(rng, base, rng.choice([1, 8, 40]), "abé")))
        for base in bases
    ]
    distances = np.array([levenshtein(*pair) for pair in pairs])
    for limits in (distances, distances - 1, distances // 3, np.full(len(pairs), 6)):
        assert (
            within_edit_distance_batch(pairs, limits).tolist()
            == (distances <= limits).tolist()
        )


def test_runtime_on_long_lines_scales_with_distance_not_limit():
    line = "".join(random.Random(10).choices("abcdefgh", k=400_000))
    start = time.process_time()
    assert within_edit_distance(f"x{line}", f"{line}y", 20_000)
    assert time.process_time() - start < 4
    edited = "".join(
        "#" if pos % 10 == 0 else char for pos, char in enumerate(line[:20_000])
    )
    assert within_edit_distance(
        line[:20_000], edited, 2000
    ) and not within_edit_distance(line[:20_000], edited, 1999)


def test_sketches_keep_all_near_duplicate_pairs_and_reject_unrelated_lines():
    rng = random.Random(11)
    letters = "abcdefghijklmnopé😀 "
    tolerance = EditTolerance()
    texts = ["".join(rng.choices(letters, k=length)) for length in range(40, 900)]
    count = len(texts)
    texts += [
        "".join(apply_random_edits(rng, text, len(text) // 21, letters))
        for text in texts
    ]
    sketches = Sketches(
        [sketch([text]).tobytes() for text in texts], np.array([*map(len, texts)])
    )
    indices = np.arange(count)
    assert len(sketches.plausible(indices, indices + count, tolerance.edits)) == count
    assert len(sketches.plausible(indices, indices + 1, tolerance.edits)) < 0.01 * count


def test_shuffle_fan_out_is_bounded_for_large_shard_counts():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 1_000_000)
    network = ShuffleNetwork.spanning(250_000)
    members = np.arange(len(hashes)) // 100
    chunks = network.post(
        network.entries(KeyBatch(hashes, members, hashes % 8 == 0)), members
    )
    assert len(chunks) <= key_exchange.FAN_OUT and chunks.nbytes < 7 * len(hashes)


@pytest.mark.parametrize("alphabet", ["01", "0123456789", "abcdé😀 "])
def test_parity_filter_keeps_all_near_duplicate_pairs(alphabet):
    rng = random.Random(5)
    bases = [rng.choices(alphabet, k=length) for length in (0, 3, 14)]
    texts = [
        "".join(apply_random_edits(rng, base, rng.randrange(4), alphabet))
        for base in bases
        for _ in range(30)
    ]
    left, right = np.triu_indices(len(texts), 1)
    distances = np.array(
        [levenshtein(texts[i], texts[j]) for i, j in zip(left, right, strict=True)]
    )
    assert len(filter_candidate_pairs(texts, left, right, distances)) == len(distances)


def test_parity_filter_prunes_most_pairs_differing_only_in_digits():
    rng = random.Random(6)
    texts = [
        f"Order {rng.randrange(10**10):010} has left the warehouse" for _ in range(200)
    ]
    left, right = np.triu_indices(len(texts), 1)
    assert len(
        filter_candidate_pairs(texts, left, right, np.full(len(left), 3))
    ) < 0.05 * len(left)


@pytest.mark.parametrize(
    "tolerance",
    [
        EditTolerance(),
        EditTolerance(None, 3),
        EditTolerance(3),
        EditTolerance(5, 4),
        EditTolerance(2, 2),
        EditTolerance(12, 2),
    ],
)
def test_near_duplicate_always_probes_a_segment_of_the_shorter_line(tolerance):
    rng = random.Random(2)
    index = SegmentIndex(tolerance)
    for _ in range(1500):
        line = "".join(chr(0x4E00 + offset) for offset in range(rng.randrange(2, 300)))
        edits = rng.randint(1, tolerance.max_edits or tolerance.edits(len(line)) + 1)
        shorter, longer = sorted(
            (line, "".join(apply_random_edits(rng, line, edits, "xyz"))), key=len
        )
        if edits <= tolerance.edits(len(shorter)):
            segments, _ = get_segment_and_probe_keys(index, shorter)
            assert len(segments) == tolerance.edits(len(shorter)) + 1
            assert set(segments) & set(get_segment_and_probe_keys(index, longer)[1])


def test_finds_single_unchanged_segment_at_maximum_shift():
    rng = random.Random(7)
    index = SegmentIndex(EditTolerance())
    for length in [*range(20, 700), 1023, 1024, 2559, 5000, 32_700]:
        line = "".join(
            chr(0x20000 + offset) for offset in rng.sample(range(length), length)
        )
        edits = length // 20
        width = index.probes(length)[-1].width
        segments = set(get_segment_and_probe_keys(index, line)[0])
        for unchanged_segment in (0, edits // 2, rng.randint(0, edits), edits):
            for edit_before, edit_after in (
                ("{}x", "{}x"),
                ("", "{}x"),
                ("{}x", ""),
                ("x", "x"),
            ):
                edited = list(line)
                for segment in set(range(edits + 1)) - {unchanged_segment}:
                    pos = segment * width + width // 2
                    edited[pos] = (
                        edit_before if segment < unchanged_segment else edit_after
                    ).format(line[pos])
                assert len("".join(edited)) < length or segments & set(
                    get_segment_and_probe_keys(index, "".join(edited))[1]
                )


def test_probe_count_is_at_most_linear_in_line_length():
    index = SegmentIndex(EditTolerance())
    assert all(
        len(get_segment_and_probe_keys(index, "a" * length)[1]) < 3 * length
        for length in (100, 1024, 2**17)
    )


@pytest.mark.parametrize(
    ("partitions", "fan_out", "large"), [(1, 256, 1024), (5, 256, 3), (5, 2, 3)]
)
def test_shards_return_all_members_of_buckets_with_a_candidate_pair(
    spark, monkeypatch, partitions, fan_out, large
):
    monkeypatch.setattr(key_exchange, "FAN_OUT", fan_out)
    monkeypatch.setattr(key_exchange, "LARGE_BUCKET", large)

    def generate_keys(texts):
        """Key each text by its first character, indexing only texts of even length."""
        keys = np.array([ord(text[0]) for text in texts]) * 0x1E3779B97F4A7C15
        return [
            KeyBatch(
                keys, np.arange(len(texts)), np.full(len(texts), len(texts[0]) % 2 == 0)
            )
        ]

    texts = [
        *(f"a{number:02}" for number in range(30)),
        "a100",
        "b1",
        "b22",
        "c11",
        "c22",
        "d1",
    ]
    lines = table(
        spark, [*enumerate(texts), (0, texts[0])], "member bigint, text string"
    ).repartition(partitions)
    buckets = defaultdict(set)
    for row in (rows := records(shared_segments(lines, generate_keys, 0))):
        buckets[row["bucket"]].add(row["member"])
    assert sorted(map(sorted, buckets.values())) == [[*range(31)], [31, 32]]
    assert {30, 31} <= {row["member"] for row in rows if row["active"]}


def test_large_group_sharing_many_keys_emits_few_rows_per_member(spark):
    num_members, num_shared_keys = 20_000, 60

    def generate_keys(batches):
        """Assign the same keys to all members, plus one inactive key to half of them."""
        for batch in batches:
            members, keys = np.meshgrid(
                batch["id"].to_numpy(), np.arange(1, num_shared_keys + 2), indexing="ij"
            )
            mask = (keys <= num_shared_keys) | (members >= num_members // 2)
            yield KeyBatch(
                keys[mask] * 0x1E3779B97F4A7C15,
                members[mask],
                keys[mask] <= num_shared_keys,
            )

    result = key_exchange.find_shared_buckets(
        spark.range(num_members, numPartitions=1), generate_keys, 0
    ).toArrow()
    assert set(zip(*result.to_pydict().values(), strict=True)) == {
        (member, 0, True, True) for member in range(num_members)
    }
    assert len(result) < num_members * num_shared_keys // 10


def brute_force_line_dedup(rows: list[tuple], tolerance: EditTolerance) -> dict:
    def is_near_duplicate(first: str, second: str) -> bool:
        edits = tolerance.edits(min(len(first), len(second)))
        return (
            abs(len(first) - len(second)) <= edits
            and levenshtein(first, second) <= edits
        )

    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        exact_repeats = []
        near_repeats = []
        for line_no, line in enumerate(text.split("\n")):
            if line.strip() and line in seen:
                exact_repeats.append(line_no)
            elif line.strip() and any(is_near_duplicate(line, other) for other in seen):
                near_repeats.append(line_no)
            else:
                retained_lines.append(line)
            if line.strip():
                seen.add(line)
        results[doc_id] = "\n".join(retained_lines), exact_repeats, near_repeats
    return results


@pytest.mark.parametrize(
    ("tolerance", "block", "crowded"),
    [
        (EditTolerance(), 1024, 8),
        (EditTolerance(2, 6), 3, 8),
        (EditTolerance(2, 6), 2, 1),
        (EditTolerance(None, 6), 2, 1),
    ],
)
def test_line_deduplication_matches_brute_force(
    spark, monkeypatch, tolerance, block, crowded
):
    monkeypatch.setattr("quotemarket.llm.lines.CROWDED_BLOCKS", crowded)
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", block)
    monkeypatch.setattr(frames, "BROADCAST_KEYS", block)
    monkeypatch.setattr(key_exchange, "LARGE_BUCKET", 2 * block)
    monkeypatch.setattr("quotemarket.llm.lines.WAVE_CHARS", 200 * block)
    rng = random.Random(block)
    bases = [
        "".join(rng.choices("abcdeé😀 ", k=length))
        for length in (4, 12, 20, 31, 40, 62)
    ]
    lines = [
        "",
        "  ",
        *(
            "".join(apply_random_edits(rng, base, rng.randrange(5), "abc"))
            for base in bases
            for _ in range(12)
        ),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(8))))
        for doc_id in rng.sample(range(-9, 99), 40)
    ]
    results = records(dedupe_lines(table(spark, rows), tolerance))
    expected = brute_force_line_dedup(rows, tolerance)
    assert sum(len(near_repeats) for _, _, near_repeats in expected.values()) > 10
    assert {
        row["doc_id"]: (row["text"], row["exact_repeats"], row["near_repeats"])
        for row in results
    } == expected
    assert_extra_columns_preserved(results)


@pytest.mark.parametrize(("block", "crowded"), [(1024, 8), (1, 1)])
def test_edit_tolerance_scales_with_line_length(spark, monkeypatch, block, crowded):
    monkeypatch.setattr("quotemarket.llm.lines.CROWDED_BLOCKS", crowded)
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", block)
    rng = random.Random(8)

    # The lines and edits are synthetic. No base line contains a marker character, so each costs exactly one edit.
    def corrupt_line(line: str, replacement: str, extra_edits: int) -> str:
        positions = set(rng.sample(range(len(line)), len(line) // 20 + extra_edits))
        return "".join(
            replacement.format(char) if pos in positions else char
            for pos, char in enumerate(line)
        )

    bases = [
        "".join(rng.choices("abcdefghé😀 ", k=length))
        for length in (80, 159, 319, 875, 2559)
    ]
    corruptions = [("#", 0), ("{}+", 0), ("%", 1), ("{}&", 1)]
    docs = [
        bases,
        *(
            [corrupt_line(base, *corruption) for base in bases]
            for corruption in corruptions
        ),
    ]
    results = records(dedupe_lines(table(spark, list(enumerate(map("\n".join, docs))))))
    all_line_nos = [*range(len(bases))]
    assert {row["doc_id"]: row["near_repeats"] for row in results} == {
        0: [],
        1: all_line_nos,
        2: all_line_nos,
        3: [],
        4: [],
    }


@pytest.mark.parametrize("tolerance", [EditTolerance(), EditTolerance(3)])
def test_templated_lines_yield_all_near_duplicate_pairs_and_few_false_positives(
    spark, tolerance
):
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzé😀"
    # Line lengths straddle 128, where the segment width changes for three edits.
    template = "This page was made for {} and may not be passed on without a written permission."
    texts = [
        template.format("".join(rng.choices(letters, k=rng.randint(47, 53))))
        for _ in range(150)
    ]
    texts += [
        "".join(apply_random_edits(rng, text, rng.randint(1, 4), letters))
        for text in texts
    ]
    lines = table(spark, list(enumerate(texts)), "member bigint, text string")
    resolved_df = lines.where("member % 7 = 0").select("member")
    memberships = records(
        rare_segment_memberships(
            lines, resolved_df, tolerance.max_edits, tolerance.chars_per_edit
        )
    )
    buckets = defaultdict(set)
    for row in memberships:
        buckets[row["bucket"]].add(row["member"])
    candidates = {
        (row["member"], other)
        for row in memberships
        if row["active"]
        for other in buckets[row["bucket"]]
    }
    pairs = permutations(range(len(texts)), 2)
    near_duplicates = {
        (i, j)
        for i, j in pairs
        if i % 7 and within_edit_distance(texts[i], texts[j], 3)
    }
    assert min(map(len, texts)) < 128 < max(map(len, texts))
    assert (
        len(near_duplicates) > 150
        and near_duplicates <= candidates
        and len(candidates) < 3 * len(texts)
    )


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = " ".join(generate_random_words(random.Random(3), 30_000))
    rows = [
        (1, "menu\n" + long_text),
        (2, f"x{long_text[1:-1]}!\n\nown"),
        (3, "menu\n" * 50_000 + "end"),
        (4, "menu\n "),
        (5, "twice"),
        (5, "twice"),
        (None, "own\nno id"),
        (6, None),
        (7, ""),
    ]
    results = records(drop_repeated_lines(table(spark, rows)))
    assert sorted(((row["doc_id"], row["text"]) for row in results), key=repr) == [
        rows[0],
        (2, "\nown"),
        (3, "end"),
        (5, "twice"),
        (5, "twice"),
        (None, "no id"),
    ]


def test_handles_empty_table_and_null_or_empty_text(spark):
    assert records(dedupe_lines(table(spark, []))) == []
    results = records(dedupe_lines(table(spark, [(1, None), (2, "")])))
    assert {row["doc_id"]: (row["text"], row["exact_repeats"]) for row in results} == {
        1: (None, []),
        2: ("", []),
    }


def test_line_with_repeated_substrings_does_not_match_itself(spark):
    rows = [
        (1, "=" * 80),
        (2, "ha" * 45),
        (3, "Contents " + "." * 70 + " 17"),
        (4, "=" * 80),
    ]
    text_by_id = {
        row["doc_id"]: row["text"] for row in records(dedupe_lines(table(spark, rows)))
    }
    assert text_by_id == {**dict(rows), 4: ""}


def generate_near_duplicates(
    lengths: tuple[int, ...], copies: int
) -> list[tuple[int, str]]:
    rng = random.Random(3)
    bases = ["".join(rng.choices("abcdefgh", k=length)) for length in lengths]
    return list(
        enumerate(
            "".join(apply_random_edits(rng, base, 1, "xyz"))
            for base in bases
            for _ in range(copies)
        )
    )


def test_match_checkpoints_are_deleted_before_the_next_wave(spark, monkeypatch):
    wave_checkpoints = []

    def shared_segments_spy(*args):
        existing = list_checkpoint_folders(spark)
        assert not any(created & existing for created in wave_checkpoints)
        matches_df = shared_segments(*args)
        wave_checkpoints.append(list_checkpoint_folders(spark) - existing)
        return matches_df

    monkeypatch.setattr("quotemarket.llm.lines.shared_segments", shared_segments_spy)
    monkeypatch.setattr("quotemarket.llm.lines.WAVE_CHARS", 500)
    rows = generate_near_duplicates((50, 52, 90), 4)
    results = records(dedupe_lines(table(spark, rows)))
    assert (
        len(wave_checkpoints) > 1
        and all(wave_checkpoints)
        and not any(
            created & list_checkpoint_folders(spark) for created in wave_checkpoints
        )
    )
    expected = brute_force_line_dedup(rows, EditTolerance())
    assert {
        row["doc_id"]: (row["text"], row["exact_repeats"], row["near_repeats"])
        for row in results
    } == expected


def test_batched_sketch_filtering_matches_single_pass(spark, monkeypatch):
    lines = spark.createDataFrame(
        generate_near_duplicates((60, 61, 62, 63), 2), "member bigint, text string"
    )
    pairs = [(i, j) for i, j in permutations(range(8), 2) if i < j]
    rows = [
        (member, bucket, True, False)
        for bucket, pair in enumerate(pairs)
        for member in pair
    ]
    schema = "member bigint, bucket bigint, active boolean, large boolean"
    memberships = spark.createDataFrame([*rows, (5, 99, True, True)], schema)
    calls = []
    original_fn = line_sketches._with_partners
    monkeypatch.setattr(
        line_sketches,
        "_with_partners",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    expected = sorted(
        line_sketches.screened(memberships, lines, EditTolerance().edits).collect()
    )
    assert len(calls) == 1 and {
        (member, member // 2 * 2, True) for member in range(8)
    } < set(expected)

    monkeypatch.setattr(line_sketches, "LEAST_TURN", 1)
    assert (
        sorted(
            line_sketches.screened(memberships, lines, EditTolerance().edits).collect()
        )
        == expected
    )
    batch_sizes = [batch_df.count() for batch_df, *_ in calls[1:]]
    assert sum(batch_sizes) == len(rows) > max(batch_sizes)


def test_worker_probe_cache_memory_is_bounded():
    index = SegmentIndex(EditTolerance())
    arrays = (
        array
        for length in range(20, 2048)
        for probes in index.probes(length)
        for array in probes[1:]
    )
    assert sum(array.nbytes for array in arrays) < 16 * 2**20


def test_small_input_is_indexed_in_few_tasks_regardless_of_shuffle_partitions(
    spark, monkeypatch
):
    file_counts = []
    cores = spark.sparkContext.defaultParallelism

    def shared_segments_spy(lines, *args):
        file_counts.append(len(lines.inputFiles()))
        return shared_segments(lines, *args)

    monkeypatch.setattr("quotemarket.llm.lines.shared_segments", shared_segments_spy)
    docs = spark.range(500).selectExpr("id as doc_id", "md5(string(id)) as text")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    try:
        with large_input_paths(spark):
            assert drop_repeated_lines(docs).count() == 500
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert max(file_counts) <= cores
