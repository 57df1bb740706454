"""DataFrame operators of the listing jobs; each composes with ``DataFrame.transform``."""
