"""DataFrame-to-DataFrame operators: vocabulary, annotation, reports and analyses."""
