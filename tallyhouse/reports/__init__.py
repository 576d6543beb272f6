"""Ranked business reports on accounts, agents, channels and cities."""
