"""Tests for silent data loss detection, using small synthetic inputs that are easy to verify."""

from __future__ import annotations

from lexharvest.operators import blind_spots
from tests.support.tables import day, make_df, regulation, collect_sorted_tuples


def test_flags_watermark_only_when_future_date_exceeds_all_valid_dates(spark):
    rows = [
        regulation(1, created_at=day(5), update_at=None),
        regulation(3, created_at=day(9000), update_at=day(6)),
        regulation(2, created_at=day(9000), update_at=day(6)),
        regulation(4, entity="Canales", created_at=day(2), update_at=day(1)),
        regulation(5, entity="Canales", created_at=day(3), update_at=day(3)),
        regulation(6, entity="Salinas", created_at=day(2), update_at=day(1)),
    ]
    result_df = blind_spots.find_future_dated_watermarks(
        make_df(spark, "regulations", rows)
    )
    expected = [("Faros", day(9000), day(5), 2, 2), ("Salinas", day(2), None, 1, 6)]
    assert collect_sorted_tuples(result_df, *result_df.columns) == expected


def test_matches_unknown_entity_only_when_normalized_name_is_unambiguous(spark):
    agencies_df = make_df(
        spark, "agencies", [{"entity": name} for name in ("Ríos", "Mar", "MAR")]
    )
    variants = [(1, "RIOS "), (1, "RIOS "), (2, "RIOS "), (3, "mar"), (4, "Ríos")]
    batch_df = make_df(
        spark, "regulations", [regulation(n, entity=name) for n, name in variants]
    )
    stored_df = make_df(spark, "regulations", [regulation(1, entity="Ríos")] * 2)
    result_df = blind_spots.find_unknown_entities(batch_df, agencies_df, stored_df)
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        ("RIOS ", "Ríos", 2, 1),
        ("mar", None, 1, 0),
    ]


def test_finds_gaps_between_existing_numbers_in_same_year(spark):
    titles = [
        "Decreto 2 de 2020",
        "LEY No. 3 de 2020",
        " Auto 7 de 2020 (rev.)",
        "Auto 9 de 2021",
    ]
    rows = [
        regulation(n, title=title)
        for n, title in enumerate([*titles, "Sin número", None])
    ]
    gaps_df = blind_spots.find_numbering_gaps(make_df(spark, "regulations", rows))
    assert collect_sorted_tuples(gaps_df, *gaps_df.columns) == [("Faros", 2020, 4, 6)]


def test_flags_citation_without_matching_title_in_same_entity(spark):
    summary = "Por la cual se MODIFICA EL Decreto 77 de 2001"
    rows = [
        regulation(1, title=" DECRETO 77 de 2001 ", summary=None),
        regulation(2, summary=summary),
        regulation(3, entity="Canales", summary=summary, created_at=day(9)),
        regulation(4, entity="Canales", summary=summary, created_at=day(2), title=None),
        regulation(5, entity=None, summary=summary),
    ]
    result_df = blind_spots.find_dangling_citations(make_df(spark, "regulations", rows))
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        ("Canales", "decreto 77 de 2001", 2, 3, day(2))
    ]
