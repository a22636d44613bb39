"""Triggered streaming runs: process what is new, then stop."""
