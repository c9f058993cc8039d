"""Tests of the reelsim library."""
