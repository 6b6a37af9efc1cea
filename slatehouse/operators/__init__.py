"""Skew-resistant DataFrame operators that stay balanced when the data has hot keys."""
