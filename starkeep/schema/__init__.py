"""Classes for declaring tables and star schemas."""
