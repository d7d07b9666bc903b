"""Tests for the training jobs, evaluated by model accuracy on held-out data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from quotemarket.plans import sql_text
from quotemarket.plans.inputs import load_offers_with_features
from quotemarket.plans.training import jobs
from quotemarket.sources.files import read_table
from tests.support import query


@pytest.fixture(scope="module")
def offers(data_dir):
    """Return liability prices and parking loading factors for distinct offers with a non-null birth date."""
    sql = f"""
        select distinct id_case, crawling_date, insurer, price, coalesce(factor, 1) as loading
        from site_offers join ({sql_text("site_price_list")}) using (id_case)
        left join loading_factors
            on current_target = insurer || '_basic_price' and feature_values = '(''' || vehicle_parking_place || ''',)'
        where package = 'basic' and contractor_birth_date is not null"""
    return pd.DataFrame(query(data_dir, sql))


@pytest.fixture(scope="module")
def arvix(offers):
    return offers.query("insurer == 'arvix'").dropna(subset="price")


@pytest.fixture(scope="module")
def latest_errors(data_dir):
    sql = f"""
        select *, abs(error) as size from ({sql_text("price_pairs")}) join crawl_quotes using (id_case)
        where target_variable = 'arvix_price' qualify run_id = max(run_id) over ()"""
    errors_pdf = pd.DataFrame(query(data_dir, sql))
    return errors_pdf.assign(
        large=errors_pdf["size"] > errors_pdf["size"].quantile(0.75)
    ).drop(columns="fold")


def joined(run, expected_pdf, join_keys="id_case"):
    merged_pdf = run.rows.to_pandas().merge(
        expected_pdf, on=join_keys, how="outer", validate="one_to_one", indicator=True
    )
    assert set(merged_pdf["_merge"]) == {"both"}
    return merged_pdf


def relative_mae(actual, predicted, baseline):
    return (actual - predicted).abs().mean() / (actual - baseline).abs().mean()


def roc_auc(labels, scores):
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def assert_balanced_folds(strata, folds):
    fold_sizes = pd.crosstab(strata, folds)
    assert (
        list(fold_sizes.columns) == [0, 1, 2, 3]
        and (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    )


def test_error_model_requires_trained_price_model(spark, data_dir):
    with pytest.raises(LookupError, match="train one first"):
        jobs.train_error_model(spark, data_dir, target="zorvat_price")
