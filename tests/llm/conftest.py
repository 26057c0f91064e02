"""The corpus operators' tests share the session of the other tests."""
