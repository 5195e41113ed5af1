"""Lazy DataFrame operators: typing, cleaning, features, profiles, reports, spatial joins,
map layers and models."""
