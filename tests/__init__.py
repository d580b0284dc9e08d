"""Tests for the tillsift library."""
