"""Tests for raresift."""
