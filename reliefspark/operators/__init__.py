"""Reusable DataFrame operators: filters, latest-row choice, value-weighted
case accounting, spines, rankings, spatial joins and stat sheets."""
