"""Readers for raw inputs, and storage for the directories and tables that jobs write."""
