"""Multi-step jobs: graph loads into stores, profile stores, query entry points."""
