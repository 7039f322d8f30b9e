"""Linear model on weekly rows, against a plain solve and known answers."""

from __future__ import annotations

import numpy as np
import pytest

from feedprep.errors import FeedError
from feedprep.plans import modelling, publish

INPUTS = ["media", "events", "ad_value", "offers"]


def table(spark, values):
    return spark.createDataFrame(values.tolist(), ", ".join(f"{c} double" for c in ["orders", *INPUTS]))


def plain_fit(values):
    """Coefficients, errors and overlap from the normal equations in full."""
    x = np.column_stack((np.ones(len(values)), values[:, 1:]))
    slopes, *_ = np.linalg.lstsq(x, values[:, 0], rcond=None)
    rest = values[:, 0] - x @ slopes
    errors = np.sqrt(rest @ rest / (len(x) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
    overlap = []
    for i in range(1, x.shape[1]):
        others = np.delete(x, i, axis=1)
        left = x[:, i] - others @ np.linalg.lstsq(others, x[:, i], rcond=None)[0]
        overlap.append(np.sum((x[:, i] - x[:, i].mean()) ** 2) / (left @ left))
    return slopes, errors, overlap


def test_fit_matches_a_plain_solve(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(80, 5)) * [5, 1, 2, 3, 1] + [100, 50, 3, 7, 2]
    values[:, 2] += 0.9 * values[:, 1]
    got = modelling.fit_linear_model(table(spark, values), "orders", INPUTS).collect()
    slopes, errors, overlap = plain_fit(values)
    assert [r.term for r in got] == ["constant", *INPUTS]
    np.testing.assert_allclose([r.coefficient for r in got], slopes, rtol=1e-8)
    np.testing.assert_allclose([r.std_error for r in got], errors, rtol=1e-8)
    np.testing.assert_allclose([r.vif for r in got[1:]], overlap, rtol=1e-8)
    assert abs(sum(r.contribution for r in got) - values[:, 0].sum()) < 1e-6


def test_currency_does_not_matter(spark):
    values = np.random.default_rng(2).normal(size=(40, 5)) + 10
    dear = values * [1, 1e9, 1, 1, 1]
    one, other = (modelling.fit_linear_model(table(spark, v), "orders", INPUTS).collect() for v in (values, dear))
    np.testing.assert_allclose([r.contribution for r in one], [r.contribution for r in other], rtol=1e-7)
    np.testing.assert_allclose([r.vif for r in one[1:]], [r.vif for r in other[1:]], rtol=1e-7)


def test_inputs_without_information(spark):
    values = np.random.default_rng(3).normal(size=(40, 5))
    values[:, 4] = 7
    got = modelling.fit_linear_model(table(spark, values), "orders", INPUTS).collect()
    assert [r.term for r in got] == ["constant", "media", "events", "ad_value"]
    values[:, 3] = 2 * values[:, 1] - values[:, 2] + 1
    with pytest.raises(FeedError, match="fully determined"):
        modelling.fit_linear_model(table(spark, values), "orders", INPUTS)


def test_model_on_the_weekly_panel(spark, sf001):
    got = {r.term: r for r in modelling.media_mix_model_job(spark, sf001).collect()}
    panel = publish.weekly_model_panel(spark, sf001).toPandas().set_index("week")
    media = modelling.media_carry_over_job(spark, sf001).toPandas().groupby("week")["carried"].sum()
    values = np.column_stack([panel["orders"], media.reindex(panel.index).fillna(0), panel["events"], panel["ad_value"], panel["offers"]]).astype(float)
    moving = [i for i in range(1, 5) if np.ptp(values[:, i])]
    slopes, errors, _ = plain_fit(values[:, [0, *moving]])
    assert list(got) == ["constant", *[INPUTS[i - 1] for i in moving]]
    np.testing.assert_allclose([r.coefficient for r in got.values()], slopes, rtol=1e-6)
    np.testing.assert_allclose([r.std_error for r in got.values()], errors, rtol=1e-6)
    assert abs(sum(r.contribution for r in got.values()) - panel["orders"].sum()) < 1e-3
