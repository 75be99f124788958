"""A search over a feature that is too wide for the driver finds the models that MLlib finds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from clickcast.operators.wide_ridge import WideRows
from clickcast.plans.model import LABEL_VALUE, WEIGHT, fit_bundle, training_set
from clickcast.sources.schema import FEATURE_FIELDS


@pytest.fixture(scope="module")
def train(spark):
    """Made-up requests of 2,500 devices, some without one; clicks depend on publisher and device."""
    rows = spark.range(6000).withColumns({f: F.lit("a") for f in FEATURE_FIELDS if f not in ("size", "timestamp")})
    device = F.col("id") % 2500
    log = rows.withColumns({
        "timestamp": F.lit("1770000000"), "size": F.array(F.lit("320"), F.lit("50")),
        "publisher": F.concat(F.lit("p"), F.col("id") % 3), "user": F.when(device % 50 > 0, F.concat(F.lit("u"), device)),
        "label": F.pmod(F.xxhash64("id"), F.lit(10)) < 2 + 2 * (F.col("id") % 3) + 3 * (device % 2),
    })
    found = training_set(log)
    yield found
    found.release()


@pytest.mark.parametrize("intercept", [True, False])
def test_coefficients_that_stay_with_their_rows_are_those_of_mllib(train, intercept):
    settings = {"regParam": 0.2, "elasticNetParam": 0.0, "fitIntercept": intercept, "maxIter": 200, "tol": 1e-12}
    mllib = fit_bundle(train, **settings)
    expected, bound = mllib.classifier.coefficients.toArray(), mllib.intercept
    rows = WideRows.of(train.slots().withColumn("held", F.lit(False)), train.encoder, LABEL_VALUE, WEIGHT, frequent=10)
    model = rows.fit(rows.totals(True), 0.2, intercept, 200, 1e-12, every_row=True)
    own = rows.coefficients(model).collect()
    assert len(own) == train.encoder.layout_of("user")["k"] - 10
    assert model.intercept == pytest.approx(bound, abs=1e-4)
    assert model.shared == pytest.approx(expected[rows.shared_slots()], abs=1e-4)
    assert max(abs(r.coefficient) for r in own) > 0.1
    assert all(r.coefficient == pytest.approx(expected[r.slot], abs=1e-4) for r in own)
    rows.blocks.unpersist()


def test_finding_all_places_sends_no_table_as_wide_as_the_vocabularies(train):
    requests = train.encoder.vocabulary.where("feature = 'user'").selectExpr(
        "value AS user", *[f"'a' AS {f}" for f in ("network", "appOrSite", "os", "interests", "type", "publisher")],
        "'1770000000' AS timestamp", "array('320', '50') AS size")
    found = train.places.look_up(requests)
    sent = found._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
    assert "place#" not in sent
    assert found.select("_place_user").distinct().count() == train.encoder.layout_of("user")["k"]
