"""Duplicate matching and type prediction: brute force, invented cases, held-out accuracy."""

import itertools

from layerkit.plans import feed, matching, type_model
from tests.tables import raw_row, run_row, T0, write_tables


def test_branches_stay_apart_and_misspelled_copies_merge(spark, scratch):
    # Invented entries: two branches of a chain in one city, one of them entered three times with slips.
    same = dict(city="Denver", state="Colorado", latitude=None, longitude=None, phone=None)
    raw = [
        raw_row("a1", name="Great Divide Brewing", street="2201 Arapahoe St", postal_code="80205", **same),
        raw_row("a2", name="Great Divde Brewing", street="2201 Arapahoe St.", postal_code="80205-1100", **same),
        raw_row("a3", name="Graet Divide Brewing", street="2201 arapahoe st", postal_code="80205", **same),
        raw_row("b1", name="Great Divide Brewing", street="1812 35th St", postal_code="80216", **same),
        raw_row("c1", name="The Other Taproom", street="2201 Arapahoe St", postal_code="80205", **same),
        raw_row("d1", name=None, street="2201 Arapahoe St", postal_code="80205", **same),
    ]
    tables = write_tables(spark, f"{scratch}/t", brewery_raw=raw, load_runs=[run_row(1, T0)])
    got = {r["id"]: r["match_id"] for r in matching.duplicate_groups(feed.directory(spark, tables)).collect()}
    assert got == {"a1": "a1", "a2": "a1", "a3": "a1"}


def test_spelling_spacing_and_format_variants_merge(spark, scratch):
    # Invented entries: three spellings of one brewery, and a namesake elsewhere.
    raw = [
        raw_row("a1", name="Stone Brewing Co.", street="1999 Citracado Pkwy", postal_code="92029",
                city="Escondido", state="California", phone=None, updated_at="2024-01-01T00:00:00.000Z"),
        raw_row("a2", name="stone  brewing co", street="1999 citracado pkwy", postal_code="92029-1234",
                city="Escondido ", state="California", phone="7602947899", updated_at="2023-01-01T00:00:00.000Z"),
        raw_row("a3", name="Stoen Brewing Co", street="1999 Citracado Pkwy.", postal_code="92029",
                city="Escondido", state="California", updated_at="2022-01-01T00:00:00.000Z"),
        raw_row("b1", name="Stone Brewing Co", street="1 Other St", postal_code="10001", city="New York",
                state="New York"),
    ]
    tables = write_tables(spark, f"{scratch}/t", brewery_raw=raw, load_runs=[run_row(1, T0)])
    out = {r["id"]: r for r in matching.fuzzy_duplicate_matching(spark, tables).collect()}
    assert set(out) == {"a1", "a2", "a3"}
    assert {r["match_id"] for r in out.values()} == {"a1"} and out["a1"]["group_size"] == 3
    merged = out["a1"]
    assert merged["name"] == "Stone Brewing Co." and merged["phone"] == "7602947899"


def test_type_model_learns_types_from_submitted_names(spark, scratch):
    # Invented names whose last word gives the type, with noise words around it.
    words = ["Iron", "Cedar", "Fox", "River", "Stone", "Maple", "Harbor", "Summit"]
    kinds = {"taproom": "Taproom", " Brewpub": "Brewpub", "micro": "Microbrewery", "nano": "Nanobrewery"}
    sent = [(n, f"{a} {b} {word}", kind, None, b, None) for n, ((a, b), (kind, word)) in
            enumerate(itertools.product(itertools.permutations(words, 2), kinds.items()))]
    sent += [(1000, None, None, None, None, None), (1001, "Iron Fox Taproom", "", None, None, None)]
    raw = [raw_row("unknown", name="Iron Cedar Taproom", brewery_type=None), raw_row("empty", name="Fox Nanobrewery", brewery_type=" "),
           raw_row("known", name="Iron Cedar Taproom", brewery_type="Large")]
    tables = write_tables(spark, f"{scratch}/t", brewery_raw=raw, load_runs=[run_row(1, T0)])
    (spark.createDataFrame(sent, "submission_id long, name string, brewery_type string, street string, city string, website_url string")
     .write.parquet(f"{tables}/submissions.parquet"))
    report = type_model.type_model_accuracy(spark, tables, test_fraction=0.25).first()
    assert report["n_test"] > 20 and report["accuracy"] > 0.9
    filled = {r["id"]: (r["filled_type"], r["type_source"]) for r in type_model.brewery_type_from_name(spark, tables).collect()}
    assert filled == {"unknown": ("taproom", "predicted"), "empty": ("nano", "predicted"), "known": ("large", "known")}


def test_type_model_beats_guessing_the_majority(spark, data_root):
    report = type_model.type_model_accuracy(spark, f"{data_root}/sf0.01").first()
    assert report["accuracy"] > report["majority_rate"] + 0.3


def test_only_entries_at_shared_places_are_compared(spark, scratch):
    # Invented entries: most stand alone at their street and phone.
    raw = [raw_row(f"x{n}", name=f"House {n}", street=f"{n} Main St", postal_code="80205", phone=f"30355501{n}") for n in range(10, 60)]
    raw += [raw_row("a1", name="Owl Ales", street="1 Elm St", postal_code="80205"), raw_row("a2", name="Owl Ale", street="1 Elm St.", postal_code="80205")]
    d = feed.directory(spark, write_tables(spark, f"{scratch}/t", brewery_raw=raw, load_runs=[run_row(1, T0)]))
    assert {r["id"] for r in matching.at_shared_places(matching.placed_names(d)).collect()} == {"a1", "a2"}
    assert {(r["id"], r["match_id"]) for r in matching.duplicate_groups(d).collect()} == {("a1", "a1"), ("a2", "a1")}
