"""Stateful stream processors and checkpointed stream runners."""
