"""Jobs for classifying small labelled images with a multilayer perceptron."""
