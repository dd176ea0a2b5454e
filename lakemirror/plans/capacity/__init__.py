"""Capacity planning jobs and the reference SQL that defines their expected results."""
