from math import ceil, floor

from quotemarket.plans import sql_text
from quotemarket.plans.evaluation.jobs import approx_error_quantiles
from quotemarket.plans.exploration.jobs import approx_offer_overview
from tests.support import query


def assert_rank_within_tolerance(estimate, values, quantile, tolerance):
    sorted_values, count = sorted(values), len(values)
    min_rank = floor(count * (quantile - tolerance) - 1)
    max_rank = ceil(count * (quantile + tolerance) + 1)
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    runs = query(
        data_dir,
        f"select run_id, list(error) as errors from ({sql_text('price_pairs')}) group by all",
    )
    errors_by_run = {run["run_id"]: run["errors"] for run in runs}
    rows = approx_error_quantiles(spark, data_dir).collect()
    assert len(rows) == 17 * len(errors_by_run)
    for row in rows:
        assert row.n == len(errors_by_run[row.run_id])
        assert_rank_within_tolerance(
            row.error, errors_by_run[row.run_id], row.level / 100, 0.001
        )
        assert_rank_within_tolerance(
            row.abs_error,
            list(map(abs, errors_by_run[row.run_id])),
            row.level / 100,
            0.001,
        )


def test_approx_offer_overview_is_close_to_exact_aggregates(spark, data_dir):
    regions = query(
        data_dir,
        r"""select coalesce(nullif(regexp_extract(contractor_postal_code, '^\d\d'), ''), 'unknown') as region,
                count(*) as quotes, count(distinct contractor_personal_id) as customers,
                list(cheapest) filter (not isnan(cheapest)) as prices
            from (select *, least(*columns('basic_price')) as cheapest from site_offers) group by all""",
    )
    rows_by_prefix = {
        row.postal_prefix: row
        for row in approx_offer_overview(spark, data_dir).collect()
    }
    assert len(rows_by_prefix) == len(regions)
    for exact in regions:
        row = rows_by_prefix[exact["region"]]
        assert (row.quotes, row.priced) == (exact["quotes"], len(exact["prices"]))
        assert abs(row.customers - exact["customers"]) <= max(
            2, 0.1 * exact["customers"]
        )
        for quantile, estimate in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            assert_rank_within_tolerance(estimate, exact["prices"], quantile, 0.01)
