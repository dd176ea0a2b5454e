"""Ready-to-run jobs over a capture: a directory with a recorded topic and its related tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that build a lake
write it to a new directory under the session's shared checkpoint directory and return the data
read back from it.
"""
