"""Distributed DataFrame operators that tolerate data skew."""
