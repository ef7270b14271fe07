"""Pure functions that build column expressions evaluated in the JVM."""
