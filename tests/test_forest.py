import itertools
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from holdfast.operators.sampling import stratified_sample
from tests.brute_force import average_precision
from tests.comparison import assert_rows


def test_stratified_sample_preserves_churn_rate_and_can_be_disabled(customers):
    sampled = stratified_sample(customers, 50)
    expected_churners = round(
        50 * customers.where("churn = 1").count() / customers.count()
    )
    assert_rows(
        sampled.groupBy("churn").count(),
        [(0, 50 - expected_churners), (1, expected_churners)],
    )
    assert_rows(stratified_sample(customers.repartition(3), 50), sampled)
    assert_rows(stratified_sample(customers, None), customers)
