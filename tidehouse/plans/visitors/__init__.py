"""Visitor queries: traffic, user journeys and identity resolution."""
