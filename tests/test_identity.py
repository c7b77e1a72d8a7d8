"""Tests for identity resolution. All names and contact details are synthetic."""

import random

from starloom.identity import customers, links, products
from starloom.session import create_small_dataframe
from tests.support import reference_connected_components, collect_sorted


def make_link_table(spark, pairs):
    return create_small_dataframe(spark, pairs, "id1 long, id2 long")


def test_zero_id_connects_components_unless_it_is_the_sentinel(spark):
    links_df = make_link_table(
        spark, [(1, 2), (2, 3), (4, 4), (7, 8), (3, 5), (3, 0), (8, 0), (9, 0)]
    )
    assert dict(collect_sorted(links.resolve_ids(links_df))) == dict.fromkeys(
        [0, 1, 2, 3, 5, 7, 8, 9], 0
    ) | {4: 4}
    with_sentinel = dict(collect_sorted(links.resolve_ids(links_df, sentinel=0)))
    assert with_sentinel == {1: 1, 2: 1, 3: 1, 5: 1, 4: 4, 7: 7, 8: 7, 9: 9}


def test_incremental_merge_matches_full_resolution(spark, store):
    rng = random.Random(5)
    pairs = [
        (rng.randint(1, 150), rng.choice([None, *range(1, 150)])) for _ in range(120)
    ]
    identity_map = links.IdentityMap(store)
    for end in (30, 60, 90, 120):
        version = identity_map.merge(make_link_table(spark, pairs[end - 30 : end]))
        assert collect_sorted(identity_map.read()) == sorted(
            reference_connected_components(pairs[:end]).items()
        )
    assert identity_map.merge(make_link_table(spark, pairs)) == version == 3
    assert collect_sorted(identity_map.read(version=1)) == sorted(
        reference_connected_components(pairs[:60]).items()
    )


def test_merge_writes_only_new_and_changed_rows(spark, store):
    identity_map = links.IdentityMap(store)
    identity_map.merge(make_link_table(spark, [(1, 2), (3, 4), (3, 5), (8, 9)]))
    identity_map.merge(make_link_table(spark, [(2, 4), (6, 0)]))
    assert collect_sorted(identity_map.table.rows_of(1, 1)) == [
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 6),
    ]


def test_homoglyph_names_resolve_to_smallest_id(spark):
    names = ["Анна", "Anna", "Аннa", "Иван", "Ivan", "Ивaн", None, ""]
    resolved = customers.resolve_ids_by_name(
        create_small_dataframe(spark, enumerate(names, 1), "id long, name string")
    )
    assert [new_id for _, new_id in collect_sorted(resolved, "id", "new_id")] == [
        1,
        2,
        1,
        4,
        5,
        4,
        7,
        7,
    ]


def test_clusters_are_transitive_across_match_keys(spark):
    accounts = [
        ("12", "A", "a@example.test", None, None),
        ("115", "B", "a@example.test", "+0 555-010", None),
        ("3", "Аннa", None, "(0) 555010", "X"),
        ("4", "АННА", "none", "555", "X"),
        ("5", "Анна", "none", "555", "Y"),
        ("6", "A", None, None, None),
    ]
    schema = (
        "customer_id string, full_name string, email string, phone string, city string"
    )
    assert collect_sorted(
        customers.build_identity_clusters(
            create_small_dataframe(spark, accounts, schema)
        )
    ) == [
        *((key, "115", 4) for key in ("115", "12", "3", "4")),
        ("5", "5", 1),
        ("6", "6", 1),
    ]


def test_duplicate_pairs_require_same_name_and_category(spark):
    listings = [
        ("A", "X"),
        ("B", None),
        ("A", "X"),
        ("A", "Z"),
        ("B", None),
        ("B", "X"),
    ]
    rows = [(str(key), *listing) for key, listing in enumerate(listings, 1)]
    products_df = create_small_dataframe(
        spark, rows, "product_id string, product_name string, category string"
    )
    assert collect_sorted(products.find_duplicate_pairs(products_df)) == [
        ("1", "3", "X"),
        ("2", "5", None),
    ]
