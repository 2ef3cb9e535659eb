"""Tests for mapping string IDs to numeric surrogate keys."""

from skillweave.operators.numbering import SurrogateKeyMap
from tests.support import make_df, collect_sorted_rows, setting


def test_surrogate_keys_preserve_order_across_partitions_and_round_trip():
    ids = sorted(["", " ", "A", "a", "é", "溶接", *(f"s{i}" for i in range(200))])
    df = make_df(
        "place int, name string", [*enumerate(ids), *enumerate(ids), (len(ids), None)]
    )
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        key_map = SurrogateKeyMap.of(
            df.filter("place < 150").select("name"),
            df.filter("place > 50").select("name"),
        )
    encoded_df = key_map.encode(df, "name")
    *keys, null_id_key = (key for _, key in collect_sorted_rows(encoded_df.distinct()))
    assert keys == sorted(set(keys)) and len(keys) == len(ids) and null_id_key is None
    assert collect_sorted_rows(
        key_map.decode(encoded_df, "name")
    ) == collect_sorted_rows(df)


def test_encode_with_inner_join_drops_unmapped_ids():
    df = make_df("name string", [("known",), ("unknown",), (None,)])
    key_map = SurrogateKeyMap.of(df.filter("name = 'known'"))
    assert collect_sorted_rows(
        key_map.decode(key_map.encode(df, "name", "inner"), "name")
    ) == [("known",)]
