from itertools import combinations

from quotemarket.llm import tiles
from quotemarket.llm.tiles import Tiling
from quotemarket.sources.tables import create_small_dataframe
from tests.support import collect_tuples

# Bucket ID -> (member count, active count). Active members come first in each bucket.
BUCKETS = {1: (3, 1), 2: (30, 6), 3: (30, 0), 4: (1, 1), 5: (20, 20)}


def collect_tiled_pairs(spark, max_blocks: int | None) -> tuple[Tiling, list[tuple]]:
    def generate_pairs(tile):
        for left, right in zip(tile.left, tile.right, strict=True):
            yield tile.bucket, *sorted(
                (tile.members[left].member, tile.members[right].member)
            )

    rows = [
        (bucket, member, 1, member < num_active)
        for bucket, (size, num_active) in BUCKETS.items()
        for member in range(size)
    ]
    tiling = Tiling(
        create_small_dataframe(
            spark, rows, "bucket bigint, member bigint, weight int, active boolean"
        ),
        max_blocks,
    )
    pairs_df = tiling.compare(
        spark.range(30).toDF("member"),
        generate_pairs,
        "bucket bigint, one bigint, other bigint",
    )
    return tiling, sorted(collect_tuples(pairs_df))


def expected_active_pairs(bucket: int) -> list[tuple]:
    size, num_active = BUCKETS[bucket]
    return [
        (bucket, left, right)
        for left, right in combinations(range(size), 2)
        if left < num_active
    ]


def test_each_pair_with_an_active_member_is_in_exactly_one_tile(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 4)
    tiling, actual = collect_tiled_pairs(spark, None)
    assert actual == [
        pair for bucket in BUCKETS for pair in expected_active_pairs(bucket)
    ]
    assert tiling.crowded_members() is None


def test_only_oversized_buckets_skip_pairs_and_report_their_members(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 4)
    tiling, actual = collect_tiled_pairs(spark, 2)
    assert [pair for pair in actual if pair[0] != 5] == expected_active_pairs(
        1
    ) + expected_active_pairs(2)
    assert 0 < sum(pair[0] == 5 for pair in actual) < len(expected_active_pairs(5)) / 2
    assert sorted(collect_tuples(tiling.crowded_members())) == [
        (member,) for member in range(20)
    ]
