"""Change-capture messages: decoding, the always-on consumer, running counts and change derivation."""
