"""Jobs and queries over a folder of stored tables.

Every public function here takes ``(spark, root)``, where ``root`` is the
folder holding the lake's Parquet tables, and returns a DataFrame.  Jobs that
write output put it in a fresh folder under the session's checkpoint folder
and return what they wrote, read back; landed CSV tables return their lines as
handed to the writer.
"""
