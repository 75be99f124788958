"""End-to-end jobs: landed JSON training and scoring, merging re-scored batches by id."""

from __future__ import annotations

from clickcast.plans import features
from clickcast.session import versions, work_folder
from tests.conftest import folder


def test_encoders_are_saved_again_into_one_folder(spark):
    path = work_folder(spark, "encoders-twice")
    first = [features.save_and_reload_encoders(spark, folder("sf0.001"), path).count() for _ in range(2)]
    assert first[0] == first[1] > 0 and len(versions(spark, path, "settings/_SUCCESS")) == 2
