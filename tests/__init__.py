"""Tests for the courtbook library."""
