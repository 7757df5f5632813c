"""Retail analytics on Spark: load, audit and analyse the sales of a store chain."""

from tillroll.operators.star import Star
from tillroll.session import build_session
from tillroll.sources.exports import read_star
from tillroll.sources.warehouse import Warehouse

__all__ = ["Star", "Warehouse", "build_session", "read_star"]
