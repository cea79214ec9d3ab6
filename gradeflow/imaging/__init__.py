"""Small NumPy helpers for one picture at a time, called inside tasks.

A picture is an array of height x width x (red, green, blue) with values from 0 to 255.
"""
