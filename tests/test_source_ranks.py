"""The owner of a code among sources of any rank and number."""

from cepdim.plans.discover import code_owner
from cepdim.schemas import ADDRESS_DIM, CODE_REJECTS


def test_owner_with_high_ranks_and_many_sources(spark):
    ranks = [62, 63, 5000, *range(10_000, 11_100)]
    catalog = spark.createDataFrame(
        [(rank, f"s{rank}", "postal_code", True) for rank in ranks],
        "source_rank int, table_origin string, code_column string, active boolean",
    )
    held = {"01001000": ranks, "01001001": [5000, 63], "01001002": [11_099]}
    source = spark.createDataFrame(
        [(i, f"s{rank}", code) for code, of in held.items() for i, rank in enumerate([*of, of[0]])],
        "row_id long, table_origin string, postal_code string",
    )
    targets = spark.createDataFrame([], ADDRESS_DIM), spark.createDataFrame([], CODE_REJECTS)
    found = {r["zipcode"]: r for r in code_owner(source, catalog, *targets).collect()}
    assert {code: (r["source_rank"], r["table_origin"], r["n_sources"]) for code, r in found.items()} == {
        code: (min(of), f"s{min(of)}", len(of)) for code, of in held.items()
    }


def test_sources_of_the_same_rank_give_one_owner(spark):
    catalog = spark.createDataFrame(
        [(1, "b", "postal_code", True), (1, "a", "postal_code", True), (2, "c", "postal_code", True)],
        "source_rank int, table_origin string, code_column string, active boolean",
    )
    source = spark.createDataFrame(
        [(1, "b", "01001000"), (2, "a", "01001-000"), (3, "b", "01001001"), (4, "c", "01001001")],
        "row_id long, table_origin string, postal_code string",
    )
    targets = spark.createDataFrame([], ADDRESS_DIM), spark.createDataFrame([], CODE_REJECTS)
    found = sorted(map(tuple, code_owner(source, catalog, *targets).collect()))
    assert found == [("01001000", "a", 1, 2), ("01001001", "b", 1, 2)]
