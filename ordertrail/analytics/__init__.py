"""Analyses of the delivery network, sellers, buyers and satisfaction."""
