"""The models users query: staging, facts, marts, audits and estimators."""
