"""Tests of the corpus operators on small rows made for them."""
