"""Scoring, segmentation and forecasting models for players and their payments."""
