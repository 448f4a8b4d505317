"""Operators over DataFrames: parsers, conforming, payload jobs, outcomes, archiving, word counts."""
