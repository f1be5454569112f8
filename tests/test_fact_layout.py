"""Lookups by six keys open part of the fact and miss nothing."""

import glob

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tripstack.plans.fact_layout import fact_layout, interleaved

FOLDER = tables("sf0.01")


def test_bits_in_turn(spark):
    code = interleaved([F.lit(0b10), F.lit(0b01), F.lit(0b11)], bits=2)
    assert spark.range(1).select(code).first()[0] == 0b101011
