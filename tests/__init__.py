"""Tests for the sanimart library."""
