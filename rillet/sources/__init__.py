"""Readers with fixed schemas for the tables and files the jobs consume."""
