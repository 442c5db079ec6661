"""Tests for the corpus operators. All texts, pages and personal data are synthetic."""
